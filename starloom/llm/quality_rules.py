"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Every text gets a few counts (symbols, repeated lines, repeated word windows).
A base rule rejects very short and very repetitive texts. Beyond it, each rule
rejects a document when one rate exceeds a cutoff, and the cutoffs are chosen
on labelled documents so that, in every stratum (language), the share of good
documents they reject stays below a stated limit with a stated confidence:

* the labelled documents of a stratum are counted per rate and grid cell, so
  only a table of fixed size reaches the driver;
* for each cutoff, from the loosest on, an exact binomial test checks the
  hypothesis that it rejects too many good documents; testing stops at the
  first cutoff that is not cleared (fixed-sequence testing);
* the error level is divided by the number of rules and strata, and the limit
  by the number of rules, so all guarantees hold together;
* among the cleared cutoffs, the one that separates labelled junk from good
  documents best is used; a rule without a cleared cutoff rejects nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import settled
from starloom.llm.words import MIX, WordCodes, slices

SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = bytes(range(0x80, 0xC0)) + b" \t\n\r\x0b\x0c"  # continuation bytes and white space
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_GRID = 200  # cells of a rate's range; the last one holds all larger rates


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``numerator / denominator`` exceeds a cutoff in (0, top]."""

    name: str
    numerator: str
    denominator: str
    top: float


RULES = (Rule("symbols", "n_symbols", "n_words", 2.0),
         Rule("repeated_words", "n_repeat_words", "n_words", 1.0),
         Rule("repeated_lines", "n_dup_lines", "n_lines", 1.0))


def text_counts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text; a null text counts as empty."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    codes, words, sizes = WordCodes(), [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if not text:
            continue
        own = text.split()
        sizes[i] = len(own)
        words += own
        out["word_chars"][i] = len(text.translate(None, _NOT_COUNTED))
        out["n_symbols"][i] = len(text) - len(text.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip()]
        out["n_lines"][i] = len(lines)
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
    out["n_words"] = sizes
    if len(words) >= 3:
        ids = codes.encode(words, len(words)).astype(np.uint64)
        doc = np.repeat(np.arange(len(texts)), sizes)
        inside = doc[2:] == doc[:-2]
        window = (ids[:-2] * MIX[0] + ids[1:-1] * MIX[1] + ids[2:] * MIX[2] + doc[2:].astype(np.uint64) * MIX[3])
        at = np.flatnonzero(inside)
        order = at[np.argsort(window[at])]
        same = window[order[1:]] == window[order[:-1]]
        again = np.concatenate([order[1:][same], order[:-1][same]])
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[again + shift] = True
        out["n_repeat_words"] = np.bincount(doc[covered], minlength=len(texts)).astype(np.int64)
    return out


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 50 words, or over half of them in repeated 3-word windows."""
    n = counts["n_words"]
    return (n < 50) | (100 * counts["n_repeat_words"] > 50 * n)


def _cells(counts: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    """Grid cell of each document's rate: 0 for a rate of 0, else 1 to ``_GRID``."""
    rate = counts[rule.numerator] / np.maximum(counts[rule.denominator], 1)
    return np.minimum(np.ceil(rate / rule.top * _GRID), _GRID).astype(np.int64)


def _binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    if k >= n:
        return 1.0
    i = np.arange(k + 1)
    logs = np.cumsum(np.concatenate([[0.0], np.log((n - i[:-1]) / (i[:-1] + 1.0))]))
    logs += i * math.log(p) + (n - i) * math.log1p(-p)
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def safe_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, level: float) -> int:
    """The cell above which a rule rejects; ``_GRID`` rejects nothing.

    ``good`` and ``bad`` count labelled documents per cell. A cutoff is cleared
    when seeing so few good documents above it would have a probability of at
    most ``level`` if it rejected a share of ``limit`` of them.
    """
    n = int(good.sum())
    best, gain = _GRID, 0
    for cell in range(_GRID - 1, -1, -1):
        wrong = int(good[cell + 1:].sum())
        if n == 0 or _binomial_cdf(wrong, n, limit) > level:
            break
        if (now := int(bad[cell + 1:].sum()) - 5 * wrong) > gain:
            best, gain = cell, now
    return best


def _measured(docs: DataFrame, id_column: str, text_column: str, stratum_column: str) -> DataFrame:
    fields = pa.schema([("id", pa.int64()), ("stratum", pa.string()), *((c, pa.int64()) for c in COUNTS),
                        ("base_failed", pa.bool_())])

    def measure(batches):
        for batch in slices(batches, 1000):
            counts = text_counts(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(counts[c]) for c in COUNTS),
                 pa.array(base_failed(counts))], schema=fields)

    return (docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
                        F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(measure, "id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)
                        + ", base_failed boolean"))


def _cell_column(rule: Rule):
    rate = F.col(rule.numerator) / F.greatest(F.col(rule.denominator), F.lit(1))
    return F.least(F.ceil(rate / F.lit(rule.top) * F.lit(_GRID)), F.lit(_GRID)).cast("int")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.03,
                error: float = 0.05) -> dict[tuple[str, str], int]:
    """Cutoff cells per (stratum, rule), from all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk); other values and
    nulls are ignored, and a repeated label counts once. Documents that the base
    rule rejects are left out, as the rules never see them.
    """
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("id"))
             .agg(F.min("quality").alias("good")))
    cells = F.array(*[F.struct(F.lit(r.name).alias("rule"), _cell_column(r).alias("cell")) for r in RULES])
    table = (measured.where(~F.col("base_failed")).join(known, "id")
             .select("stratum", "good", F.explode(cells).alias("c"))
             .groupBy("stratum", "good", "c.rule", "c.cell").count().collect())
    counted: dict[tuple[str, str], np.ndarray] = {}
    for row in table:
        counted.setdefault((row["stratum"], row["rule"]), np.zeros((2, _GRID + 1), np.int64))[row["good"], row["cell"]] += row["count"]
    level = error / max(1, len(counted))
    return {key: safe_cutoff(c[1], c[0], max_false_rejection / len(RULES), level) for key, c in counted.items()}


def verdict(cutoffs: dict[tuple[str, str], int]):
    """Column expression over measured documents: true if no rule rejects."""
    kept = ~F.col("base_failed")
    for (stratum, name), cell in sorted(cutoffs.items()):
        if cell < _GRID:
            rule = next(r for r in RULES if r.name == name)
            kept = kept & ~((F.col("stratum") == stratum) & (_cell_column(rule) > cell))
    return kept


def judge_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    stratum_column: str = "lang", **limits) -> DataFrame:
    """One row per document row with its counts, ``base_failed`` and ``kept``.

    Null texts count as empty and fail the base rule; a null stratum is a
    stratum of its own; repeated rows are judged alike; an empty table gives an
    empty result. Only the named columns are read, so others may have any name.
    """
    measured = settled(_measured(docs, id_column, text_column, stratum_column))
    return measured.withColumn("kept", verdict(fit_cutoffs(measured, labels, **limits)))


def keep_good_documents(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    # Labels meet the documents' counts, so no text is shuffled.
    cutoffs = fit_cutoffs(_measured(docs, "doc_id", "text", "lang"), labels, **limits)

    def passing(batches):
        for batch in slices(batches, 1000):
            names = batch.schema.names
            counts = text_counts(batch.column(names.index("text")).cast(pa.binary()).to_pylist())
            kept = ~base_failed(counts)
            strata = np.array([x or "" for x in batch.column(names.index("lang")).to_pylist()], dtype=object)
            for rule in RULES:
                limit = np.array([cutoffs.get((s, rule.name), _GRID) for s in strata])
                kept &= _cells(counts, rule) <= limit
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(passing, docs.schema)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether the rules keep it."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "n_lines")
