"""Type-1 dimensions: one row per natural key, stable dense surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.derive import latest_value, ranked_value
from starloom.operators.keys import assign_dense_keys
from starloom.schema import CURSOR, DIMENSIONS, NAME_DATE, DimensionSpec


class DimensionKeyError(ValueError):
    """A stored dimension holds a natural key more than once."""


def incoming_members(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-NULL natural key of ``silver``, with its latest attribute.

    The attribute is the one on the row with the greatest cursor, ties broken
    by the attribute descending, NULLs last. It is a partial aggregate, so a
    key holding a large share of the rows does not overload one task.
    """
    rows = silver.where(F.col(spec.natural_key).isNotNull())
    if spec.attribute is None:
        return rows.select(spec.natural_key).distinct()
    return rows.groupBy(spec.natural_key).agg(latest_value(spec.attribute, CURSOR).alias(spec.attribute))


def check_natural_keys(stored: DataFrame, spec: DimensionSpec) -> int:
    """Fail when a non-NULL natural key is stored twice; else return the next free key."""
    return check_all({spec.name: stored}, (spec,))[spec.name]


def check_all(stored: dict[str, DataFrame], specs) -> dict[str, int]:
    """Next free key per dimension, failing when one stores a natural key twice.

    One job answers all dimensions; nothing is written when it fails.
    """
    parts = [stored[s.name].agg(
        F.lit(s.name).alias("dim"),
        F.coalesce(F.max(s.surrogate_key), F.lit(0)).cast(T.LongType()).alias("m"),
        F.count(s.natural_key).alias("n"),
        F.count_distinct(s.natural_key).alias("d"),
    ) for s in specs]
    rows = {r["dim"]: r for r in reduce(DataFrame.unionByName, parts).collect()}
    for s in specs:
        r = rows[s.name]
        if r["n"] != r["d"]:
            dup = (stored[s.name].where(F.col(s.natural_key).isNotNull())
                   .groupBy(s.natural_key).count().where(F.col("count") > 1).first())
            raise DimensionKeyError(f"{s.table}: natural key {dup[0]!r} is stored {dup[1]} times")
    return {s.name: int(rows[s.name]["m"]) + 1 for s in specs}


def upsert_dimension(stored: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """SCD type 1 upsert of ``incoming`` members, taken as the latest, into ``stored``.

    Stored rows keep their surrogate keys; a matched row takes the incoming
    attribute, NULL included; unmatched stored rows (and a stored NULL key)
    are unchanged; new natural keys get ``m+1, m+2, ...`` in ascending key
    order, ``m`` the greatest stored key. Members are never deleted.
    """
    attr = F.col(spec.attribute) if spec.attribute else F.lit(None).cast(T.StringType())
    stacked = incoming.select(F.lit(spec.name).alias("_dim"), F.col(spec.natural_key).alias("_nk"),
                              attr.alias("_attr"), F.lit("").alias("_date"))
    return upsert_dimensions({spec.name: stored.select(*spec.columns)}, stacked, (spec,))[spec.name].select(*spec.columns)


def stacked_members(silver: DataFrame, specs=DIMENSIONS) -> DataFrame:
    """Incoming members of several dimensions in one pass: ``_dim, _nk, _attr, _date``.

    Each silver row is spread into one entry per dimension, and the entries are reduced
    per member to the latest attribute and its date (empty for none). Dates are numbered first: Spark keeps the
    greatest number of each member and attribute in a small hash map, but would sort all entries to find a greatest text.
    """
    # At most one row for each day.
    days = assign_dense_keys(silver.select(F.col(CURSOR).alias("_order")).where(F.col(CURSOR).isNotNull()).distinct(), "_order", 1, "_day")
    entries = F.explode(F.array(*[
        F.struct(F.lit(s.name).alias("_dim"), F.col(s.natural_key).alias("_nk"),
                 (F.col(s.attribute) if s.attribute else F.lit(None).cast(T.StringType())).alias("_attr"))
        for s in specs
    ]))
    spread = (silver.join(F.broadcast(days), F.col(CURSOR) == F.col("_order"), "left")
                    .select("_day", entries.alias("_e")).select("_e.*", "_day"))
    return (spread.where(F.col("_nk").isNotNull())
                  .groupBy("_dim", "_nk", "_attr").agg(F.max("_day").alias("_day"))
                  .join(F.broadcast(days), "_day", "left")
                  .groupBy("_dim", "_nk").agg(F.max(ranked_value("_attr", "_order")).alias("_last"))
                  .select("_dim", "_nk", F.when(F.col("_last.has_value"), F.col("_last.value")).alias("_attr"),
                          F.col("_last.order").alias("_date")))


def _kept(stored: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored members, each with the later of its stored and its incoming attribute.

    A stored name without a date counts as older than any other. So a late sale never
    brings an old name back, and names don't depend on the order in which batches arrive.
    """
    nk, sk = spec.natural_key, spec.surrogate_key
    if not spec.attribute:
        return stored.select(*spec.columns)
    dated = F.col(NAME_DATE) if NAME_DATE in stored.columns else F.lit(None).cast(T.StringType()).alias(NAME_DATE)
    stored = stored.select(*spec.columns, dated)
    inc = incoming.where(F.col("_dim") == spec.name).select("_nk", F.col("_attr").alias("_new"), "_date")
    newer = F.col("_date").isNotNull() & (F.col(NAME_DATE).isNull() | (
        ranked_value("_new", "_date") > ranked_value(spec.attribute, NAME_DATE)))
    pick = lambda new, old: F.when(newer, F.col(new)).otherwise(F.col(old)).alias(old)
    return (stored.join(inc, stored[nk] == inc["_nk"], "left")
                  .select(nk, pick("_new", spec.attribute), sk, pick("_date", NAME_DATE)))


def upsert_dimensions(stored: dict[str, DataFrame] | None, incoming: DataFrame,
                      specs=DIMENSIONS) -> dict[str, DataFrame]:
    """:func:`upsert_dimension` for several dimensions at once.

    ``incoming`` is :func:`stacked_members` output. It is checkpointed first,
    so the key numbering and every dimension's update read it without going
    back to silver; all new members are numbered in one pass. ``stored`` of
    None builds the dimensions from scratch: no stored keys to check, keys
    start at 1.
    """
    if stored is None:
        spark = incoming.sparkSession
        stored = {s.name: empty_dimension(spark, s) for s in specs}
        starts = {s.name: 1 for s in specs}
    else:
        starts = check_all(stored, specs)
    incoming = incoming.checkpoint(eager=True)
    new = []
    for s in specs:
        known = stored[s.name].where(F.col(s.natural_key).isNotNull()).select(F.col(s.natural_key).alias("_nk"))
        new.append(incoming.where(F.col("_dim") == s.name).join(known, "_nk", "left_anti")
                           .select("_dim", "_nk", "_attr", "_date"))
    keyed = assign_dense_keys(reduce(DataFrame.unionByName, new), "_nk", starts, "_key", group="_dim")
    out = {}
    for s in specs:
        cols = [F.col("_nk").alias(s.natural_key)]
        if s.attribute:
            cols.append(F.col("_attr").alias(s.attribute))
        cols.append(F.col("_key").alias(s.surrogate_key))
        if s.attribute:
            cols.append(F.col("_date").alias(NAME_DATE))
        added = keyed.where(F.col("_dim") == s.name).select(*cols)
        out[s.name] = _kept(stored[s.name], incoming, s).unionByName(added)
    return out


def empty_dimension(spark, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def as_members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A dimension in the common shape ``dimension, natural_key, attribute, surrogate_key``."""
    attr = F.col(spec.attribute) if spec.attribute else F.lit(None).cast(T.StringType())
    return dim.select(F.lit(spec.name).alias("dimension"),
                      F.col(spec.natural_key).alias("natural_key"),
                      attr.alias("attribute"),
                      F.col(spec.surrogate_key).alias("surrogate_key"))


def members_union(dims: dict[str, DataFrame], specs=DIMENSIONS) -> DataFrame:
    return reduce(DataFrame.unionByName, [as_members(dims[s.name], s) for s in specs])


def name_changes(stored: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored members whose attribute the incoming batch changes (NULL-safe, exact)."""
    nk, attr = spec.natural_key, spec.attribute
    inc = incoming.select(F.col(nk).alias("_nk"), F.col(attr).alias("new_name"))
    return (stored.join(inc, stored[nk] == inc["_nk"], "inner")
                  .where(~F.col(attr).eqNullSafe(F.col("new_name")))
                  .select(F.lit(spec.name).alias("dimension"), F.col(nk).alias("natural_key"),
                          F.col(spec.surrogate_key).alias("surrogate_key"),
                          F.col(attr).alias("old_name"), F.col("new_name")))


def key_findings(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Integrity findings of one stored dimension: NULL and repeated keys.

    Rows ``dimension, problem, value, rows``; no finding gives no row.
    """
    nk, sk = spec.natural_key, spec.surrogate_key
    null_nk = (dim.where(F.col(nk).isNull()).agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 0)
                  .select(F.lit("null_natural_key").alias("problem"), F.lit(None).cast("string").alias("value"),
                          "rows"))
    dup_nk = (dim.where(F.col(nk).isNotNull()).groupBy(nk).agg(F.count(F.lit(1)).alias("rows"))
                 .where(F.col("rows") > 1)
                 .select(F.lit("duplicate_natural_key").alias("problem"), F.col(nk).cast("string").alias("value"),
                         "rows"))
    dup_sk = (dim.where(F.col(sk).isNotNull()).groupBy(sk).agg(F.count(F.lit(1)).alias("rows"))
                 .where(F.col("rows") > 1)
                 .select(F.lit("duplicate_surrogate_key").alias("problem"), F.col(sk).cast("string").alias("value"),
                         "rows"))
    return (null_nk.unionByName(dup_nk).unionByName(dup_sk)
                   .select(F.lit(spec.name).alias("dimension"), "problem", "value",
                           F.col("rows").cast(T.LongType()).alias("rows")))
