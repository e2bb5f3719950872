"""Secrets in texts: known shapes, and strings that pass tests of randomness.

Known shapes are assignments to a password-like name, access keys and long
hexadecimal strings. Other keys have no fixed shape, but they are random. Each
unbroken string of letters and digits is a candidate:

* its encoding (hexadecimal, base 32, base 36, base 64) is inferred from its
  characters, which become numbers in that alphabet;
* three tests ask if those could be uniform random draws: chi-squared over the
  alphabet, runs above and below the middle, and serial correlation. A string that
  fails one is repetitive or ordered and no key;
* a fourth test weighs uniform draws from that alphabet against ordinary strings, whose
  characters follow each other as in the texts' own words. Among ordinary strings the ratio
  of both likelihoods exceeds x with a probability of 1 / x at most (Markov's
  inequality), which makes its inverse a p-value for any length and alphabet.
  Longer keys earn smaller ones;
* candidates are accepted by the Benjamini-Hochberg step-up rule in each class
  of length, so the expected share of ordinary strings among the accepted ones
  is limited for short and long strings alike. P-values are counted in steps
  of ``1 / _STEPS`` of a power of e, rounded up, so the rule needs one small table.

Everything is built from SQL functions. Positions count code points.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import settled, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

CASE_CHANGES = 0.2  # share of neighbouring letters in ordinary strings that differ in case
FALSE_DISCOVERIES = 0.05
_LIMIT = 3.3  # standard deviations; about one true key in a thousand fails a test
_STEPS = 4
_MOST = 400  # steps; p-values below e^-100 count as that

_ALPHABETS = (("^[0-9a-fA-F]+$", "0123456789abcdef"), ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
              ("^[A-Z0-9]+$|^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"))
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-"  # of ordinary strings, without case; "-" is any separator
# Ordinary strings that count besides the texts' own words, so that a few short texts suffice.
_USUAL = """the and for that with this from have not are was were which their there been other would about into more when
    some than them these could after first also where most over such through between before should because each under while
    international conference information application development university government management configuration
    environment communication organization description performance administration chapter section version example library
    local share home user system file data index default image content public static module package value number string
    und der die das nicht eine sich auch werden haben zwischen gesellschaft entwicklung verwaltung les des une pour dans
    avec sont cette gouvernement los las una para con por como entre desarrollo 2024 2019 1998 2000 100 12 10 01 20 15 30
    chapter-12 of-the-long-book usr/local/share/lib python3 web-site-name file_name_01 2024-01-15 part-2-of-10 user-id
    img/2023/10/photo-12 v2-beta north-east well-known src/main/java/org up-to-date year2020 test1 version2"""
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _matches(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, found); ``least``
    characters are needed in the pattern's second group."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if least else found
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), group.alias("group"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,found:string>>)")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("found"))
        keep = x["found"].isNotNull() & (F.length(x["group"]) >= least)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _pair_costs(texts: Column, docs: DataFrame) -> np.ndarray:
    """How unlikely (-log probability) each symbol is after each other one, or first, in words too short to be candidates."""
    words = (docs.select(F.explode(F.regexp_extract_all(texts, F.lit(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{2,15}(?![A-Za-z0-9+/_-])"), F.lit(0))).alias("w"))
             .groupBy("w").count())
    plain = F.translate(F.lower("w"), "+/_", "---")
    pairs = (words.select("count", F.explode(F.transform(F.sequence(F.lit(0), F.length("w") - 1), lambda i: F.substring(
        F.concat(F.lit(" "), plain), i + 1, F.lit(2)))).alias("pair")).groupBy("pair").agg(F.sum("count").alias("n")))
    counts = np.zeros((len(_SYMBOLS) + 1, len(_SYMBOLS)))
    usual = Counter(pair for w in _USUAL.split() for pair in zip(" " + w, re.sub("[+/_]", "-", w)))
    found = [(row["pair"], row["n"]) for row in pairs.collect()]
    total = sum(n for _, n in found)
    for (before, own), n in usual.items():
        counts[_SYMBOLS.find(re.sub("[+/_]", "-", before)) + 1, _SYMBOLS.index(own)] += n
    for pair, n in found:
        # The texts' words weigh ten times as much as the usual ones at most.
        counts[_SYMBOLS.find(pair[0]) + 1, _SYMBOLS.index(pair[1])] += n * min(1, 10 * usual.total() / total)
    symbols = (counts.sum(axis=0) + 1) / (counts.sum() + len(_SYMBOLS))
    return -np.log((counts + 5 * symbols) / (counts.sum(axis=1, keepdims=True) + 5)).ravel()


def _strength(token: Column, costs: np.ndarray) -> Column:
    """Steps of a candidate's p-value below 1, or -1 if a test of randomness fails."""
    alphabet = F.lit(_BASE64)
    for shape, letters in reversed(_ALPHABETS):
        alphabet = F.when(token.rlike(shape), F.lit(letters)).otherwise(alphabet)
    facts = F.struct(token.alias("token"), alphabet.alias("letters"), F.length(token).alias("n"),
                     F.length(alphabet).alias("k"), F.translate(F.lower(token), "+/_", "---").alias("folded"),
                     F.when(F.length(alphabet) == 32, token).when(F.length(alphabet) == 64, F.translate(token, "-_", "+/"))
                     .otherwise(F.lower(token)).alias("plain"))
    one = lambda x, f: F.transform(F.array(x), f)[0]  # names a value, so that it is computed once
    zero = F.lit(0.0)
    total = lambda xs, f: F.aggregate(xs, zero, lambda a, x: a + f(x))

    def test(x: Column) -> Column:
        n, k = x["n"].cast("double"), x["k"].cast("double")
        values = F.transform(F.split(x["plain"], ""), lambda c: F.instr(x["letters"], c).cast("double"))
        # Likelihood of uniform draws, one of four alphabets, over that of ordinary strings.
        path = F.aggregate(
            F.split(x["folded"], ""), F.struct(F.lit(0).alias("last"), zero.alias("sum")),
            lambda a, own: one(F.instr(F.lit(_SYMBOLS), own), lambda c: F.struct(
                c.alias("last"), (a["sum"] + F.get(F.lit(costs), a["last"] * len(_SYMBOLS) + c - 1)).alias("sum"))))["sum"]
        places = lambda pattern: F.length(F.regexp_replace(x["token"], pattern, "||")) - x["n"]
        letters = places("[A-Za-z]")
        joined = F.length(F.regexp_replace(x["token"], "(?<=[A-Za-z])(?=[A-Za-z])", "|")) - x["n"]
        turned = F.length(F.regexp_replace(x["token"], "(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])", "|")) - x["n"]
        case = -(turned * math.log(CASE_CHANGES) + (joined - turned) * math.log(1 - CASE_CHANGES) + (letters - joined) * math.log(0.5))
        ratio = path + F.when(x["k"] == 64, case).otherwise(0.0) - n * F.log(k) - math.log(len(_ALPHABETS) + 1)

        def judge(v: Column) -> Column:
            pairs = F.zip_with(F.slice(v, F.lit(1), x["n"] - 1), F.slice(v, F.lit(2), x["n"] - 1),
                               lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            squares = total(F.array_distinct(v), lambda c: F.pow(F.size(F.filter(v, lambda y: y == c)), F.lit(2.0)))
            uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
            turns = total(pairs, lambda p: ((p["a"] > k / 2) != (p["b"] > k / 2)).cast("double"))
            runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            middle, spread = (k + 1) / 2, (k * k - 1) / 12
            serial = total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)) / spread / F.sqrt(n - 1)
            passes = (uniform < _LIMIT) & (F.abs(runs) < _LIMIT) & (F.abs(serial) < _LIMIT)
            return F.when(passes, F.greatest(F.lit(0), F.least(F.floor(ratio * _STEPS), F.lit(_MOST))).cast("int")).otherwise(-1)

        return one(values, judge)

    return one(facts, test)


def _length_class(n: Column) -> Column:
    return F.least(F.floor(F.log2(n) * 2), F.lit(24)).cast("int")


def _spans(text: Column) -> tuple[Column, Column]:
    """Spans of known shape, and the other candidates with their strength."""
    base = F.array_sort(F.concat(_matches(text, ASSIGN, 0, 12), _matches(text, ACCESS, 1), _matches(text, HEX, 2)))
    return base, _matches(text, CANDIDATE, 3)


def _weighed(base: Column, others: Column, costs: np.ndarray) -> Column:
    free = F.filter(others, lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return F.transform(free, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"),
                                                _strength(c["found"], costs).alias("strength")))


def accept_levels(candidates: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Least strength accepted per class of length, from an array column ``others``."""
    table = (candidates.select(F.explode("others").alias("c"))
             .groupBy(_length_class(F.col("c.end") - F.col("c.start")).alias("length"), F.col("c.strength").alias("strength"))
             .count().collect())
    classes: dict[int, dict[int, int]] = defaultdict(dict)
    for row in table:
        classes[row["length"]][row["strength"]] = row["count"]
    levels = {}
    for length, counts in classes.items():
        tests, above = sum(counts.values()), 0
        for strength in sorted((s for s in counts if s >= 0), reverse=True):
            above += counts[strength]
            if math.exp(-strength / _STEPS) <= rate * above / tests:
                levels[length] = strength
    return levels


def _accepted(others: Column, levels: dict[int, int]) -> Column:
    def holds(c: Column) -> Column:
        level = F.lit(_MOST + 1)
        for length, least in levels.items():
            level = F.when(_length_class(c["end"] - c["start"]) == length, least).otherwise(level)
        return c["strength"] >= level

    return F.filter(others, holds)


def _bounds(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, base, spans``: arrays of (start, kind, end), ordered, for each row.

    ``kind`` counts in ``KINDS``; ``base`` has the spans of known shape. Null and
    empty texts have none; equal rows give equal rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base, others = _spans(text)
    costs = _pair_costs(F.col(text_column).cast("string"), docs)
    found = settled(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
                    .select("doc_id", base.alias("base"), others.alias("others"))
                    .select("doc_id", _bounds(F.col("base")).alias("base"), _weighed(F.col("base"), F.col("others"), costs).alias("others")))
    return found.select("doc_id", "base", F.array_sort(F.concat(
        "base", _bounds(_accepted(F.col("others"), accept_levels(found))))).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; ``n_chars``, if there, follows.

    Texts without secrets, nulls included, and all other columns stay as they are.
    """
    base, others = _spans(F.coalesce(F.col("text"), F.lit("")))
    costs = _pair_costs(F.col("text"), docs)
    # Stored with their texts: the levels need the candidates of all texts before the first can be masked.
    found = stored(docs.select("*", base.alias("__base"), others.alias("__others")).withColumn(
        "__others", _weighed(F.col("__base"), F.col("__others"), costs)).withColumn("__base", _bounds(F.col("__base"))), "secrets")
    levels = accept_levels(found.select(F.col("__others").alias("others")))
    spans = F.array_sort(F.concat("__base", _bounds(_accepted(F.col("__others"), levels))))

    def hide(state: Column, s: Column) -> Column:
        part = F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], part).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(F.col("__spans"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), hide,
                         lambda x: F.concat(x["out"], F.substring(F.col("text"), x["at"] + 1, F.length("text"))))
    hidden = found.withColumn("__spans", spans).withColumn(
        "text", F.when(F.size("__spans") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.when(F.size("__spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
                                   .cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts per known shape, and the places of all."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
