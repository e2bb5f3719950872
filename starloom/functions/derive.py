"""Scalar expressions used by the silver step and the dimensions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def derive_prefix(col: str | Column, delimiter: str = "-") -> Column:
    """Text before the first ``delimiter``; the whole value when there is none.

    A leading delimiter gives the empty string and NULL stays NULL, exactly as
    ``split(c, delimiter)[0]`` would, without building the array.
    """
    return F.substring_index(_col(col), delimiter, 1)


def derive_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as an unrounded DOUBLE; NULL for a zero or NULL divisor."""
    return F.try_divide(_col(num).cast(T.DoubleType()), _col(den).cast(T.DoubleType()))


def cast_to_string(col: str | Column) -> Column:
    """Decimal text of an integer column: no padding, a leading minus, NULL stays NULL."""
    return _col(col).cast(T.StringType())


def conform_types(df, schema: T.StructType, strict: bool = True):
    """Select ``schema``'s columns by name, in its order, converted to its types.

    Integral targets are reached through a decimal, so fractions are truncated
    toward zero. With ``strict`` a value that does not convert raises an error
    when the plan runs, whatever the session's ANSI setting; otherwise it
    becomes NULL.
    """
    out = []
    for field in schema.fields:
        src = F.col(field.name)
        if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            converted = src.try_cast(T.DecimalType(38, 10)).try_cast(field.dataType)
        else:
            converted = src.try_cast(field.dataType)
        if strict:
            converted = F.when(src.isNotNull() & converted.isNull(),
                               F.raise_error(F.concat(F.lit(f"cannot convert {field.name}: "),
                                                      src.cast(T.StringType())))
                               ).otherwise(converted).cast(field.dataType)
        out.append(converted.alias(field.name))
    return df.select(*out)


def latest_value(value: str | Column, order: str | Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order``.

    Ties on ``order`` go to the greatest ``value``; NULL orders and NULL values
    rank last. It is a plain ``max`` over a struct, so it aggregates partially
    before the shuffle and a hot key never lands whole in one task.
    """
    best = F.max(ranked_value(value, order))
    return F.when(best["has_value"], best["value"])


def ranked_value(value: str | Column, order: str | Column) -> Column:
    """``value`` with its ``order`` as a struct whose greatest is the latest value."""
    v, o = _col(value), _col(order)
    return F.struct(
        o.isNotNull().alias("has_order"),
        F.coalesce(o, F.lit("")).alias("order"),
        v.isNotNull().alias("has_value"),
        F.coalesce(v, F.lit("")).alias("value"),
    )


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
