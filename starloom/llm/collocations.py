"""The strongest phrases of two and three words in each language.

A phrase's score compares its count with those of its parts, at the cut where it
looks weakest. Phrases are grown best first, by branch and bound:

1. Words and word pairs of all texts are counted.
2. A pair's counts bound the score of every phrase that grows from it: three words
   can't occur more often than the pairs in them, so their score is at most the
   first pair's count over the first word's, and the last pair's over the last
   word's.
3. Pairs whose bound reaches a language's current cutoff are its frontier. Only
   triples that grow from the frontier are counted, which also tells the
   pairs that are mere parts of longer phrases.
4. Once a language has enough surviving phrases at or above its cutoff, its list is
   settled: nothing outside the frontier can reach it. Otherwise the cutoff is lowered.

Tasks learn the frontier from bit filters of a fixed size. A false hit there
only counts a triple that later joins drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import scratch_tables, stored
from starloom.llm.words import MIX, WordCodes, scramble, slices, word_hashes

PHRASES, LEAST_COUNT, PART_PERCENT = 2000, 10, 50
_FILTER_BITS = 26
_BREAK = b"\n"
# Lower case, tabs as spaces, and every mark that ends a piece as a line feed.
_FOLD = bytes(ord("\n") if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


def _words(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of texts, and their numbers in order; number 0 ends a piece."""
    codes = WordCodes({_BREAK: 0, b"": 1})
    parts = [np.zeros(1, np.int64)]
    for text in texts:
        if text:
            own = b" \n ".join(text.lower().translate(_FOLD).split(_BREAK)).split(b" ")
            parts += [codes.encode(own, len(own)), parts[0]]
    ids = np.concatenate(parts)
    return list(codes), ids[ids != 1]


def _by_language(batches) -> Iterator[tuple[str, np.ndarray, list[bytes], np.ndarray]]:
    """Each language of a batch (columns lang, text): word keys, words and word numbers."""
    for batch in slices(batches, 2000):
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in sorted(set(langs)):
            words, ids = _words(batch.column(1).take(pa.array(np.flatnonzero(langs == lang))).to_pylist())
            # Multiplied first: a plain XOR would give "es" in a language "de" the key of "de" in "es".
            keys = scramble(word_hashes(words) * MIX[0] ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))
            yield lang, keys, words, ids


def _words_and_pairs(batches):
    """Counts of words (``v`` 0, with the text), word pairs (keys ``u`` and ``v``) and a language's words (``v`` 1)."""
    for lang, keys, words, ids in _by_language(batches):
        n = np.bincount(ids, minlength=len(words))[2:]
        seen = np.flatnonzero(n) + 2
        at = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
        pairs, times = np.unique(ids[at] * len(words) + ids[at + 1], return_counts=True)
        first, second = np.divmod(pairs, len(words))
        none = pa.nulls(len(pairs), pa.string())
        text = pa.array([words[i] for i in seen] + [None], pa.binary()).cast(pa.string())
        key, names = keys.view(np.int64), ["u", "v", "lang", "word", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[key[seen], 0]), pa.array(np.r_[np.zeros(len(seen), np.int64), 1]),
                                          pa.array([lang] * len(text), pa.string()), text, pa.array(np.r_[n[seen - 2], n.sum()])], names=names)
        yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(key[second]), none, none, pa.array(times)], names=names)


def _pair_key(u: str, v: str) -> Column:
    """One key for a pair: the first word's, turned by 21 bits, XOR the second's."""
    return F.shiftleft(u, 21).bitwiseOR(F.shiftrightunsigned(u, 43)).bitwiseXOR(F.col(v))


def _bits(pairs: DataFrame, wanted: str) -> np.ndarray:
    """A bit filter of the pairs where ``wanted`` holds."""
    spot = F.shiftrightunsigned(_pair_key("u", "v"), 64 - _FILTER_BITS)
    rows = (pairs.where(wanted).select(F.shiftright(spot, 6).alias("at"), (spot % 64).cast("int").alias("bit"))
            .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    out[np.asarray(rows.column("at"))] = np.asarray(rows.column("bits"))
    return out


def _triples(docs: DataFrame, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> DataFrame:
    """Counts of triples that may reach the cutoff, or that hold a pair which does."""
    def has(bits, pairs):
        spot = pairs >> np.uint64(64 - _FILTER_BITS)
        return (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63)).astype(np.int64)) & 1 == 1

    def run(batches):
        for _, keys, _, ids in _by_language(batches):
            one = keys[ids]
            two = (one[:-1] << np.uint64(21) | one[:-1] >> np.uint64(43)) ^ one[1:]
            at = np.flatnonzero((ids[:-2] != 0) & (ids[1:-1] != 0) & (ids[2:] != 0))
            a, b = two[at], two[at + 1]
            at = at[(has(starts, a) & has(ends, b)) | has(whole, a) | has(whole, b)]
            three = (two[at] << np.uint64(21) | two[at] >> np.uint64(43)) ^ one[at + 2]
            _, first, n = np.unique(three, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(one[at[first] + i].view(np.int64)) for i in range(3)), pa.array(n)],
                                             names=["u", "v", "w", "a"])

    return docs.mapInArrow(run, "u long, v long, w long, a long").groupBy("u", "v", "w").agg(F.sum("a").alias("a"))


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 a a / (left right))`` in decimal arithmetic, which doesn't round."""
    big = lambda c: f"cast({c} as decimal(19, 0))"
    return F.expr(f"cast(1000000 * {big(a)} as decimal(19, 0)) * {big(a)} div ({big(left)} * {big(right)})")


def _best(rows: DataFrame, most: int, *order: Column) -> DataFrame:
    """The first ``most`` rows of each language with their ``rank``; shares of a language are cut first."""
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("u", "v"), F.lit(64))).orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most))


def collocations(docs: DataFrame, phrases: int = PHRASES, least_count: int = LEAST_COUNT, part_percent: int = PART_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``phrases`` best-scored phrases of each language.

    ``docs`` has columns ``lang`` and ``text``; others are ignored. ``a`` is the phrase's count,
    ``l`` and ``r`` those of its parts at the weakest cut, ``n`` the language's words.
    Phrases don't cross ``. , ; : ! ?`` or line ends. A phrase is left out when a longer one that
    holds it has ``part_percent`` of its count. A null language is ``und``; null and
    empty texts have no words, and repeated rows count each time. Without phrases the result is empty.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    with scratch_tables(docs.sparkSession, "phrases") as keep:
        counts = keep(docs.mapInArrow(_words_and_pairs, "u long, v long, lang string, word string, n long")
                      .groupBy("u", "v", "lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
        words, totals = counts.where("word is not null"), counts.where("word is null and lang is not null").select("lang", "n")
        pairs = keep(counts.where("lang is null").select("u", "v", F.col("n").alias("a"))
                     .join(words.select("u", "lang", F.col("word").alias("u_word"), F.col("n").alias("u_n")), "u")
                     .join(words.select(F.col("u").alias("v"), F.col("word").alias("v_word"), F.col("n").alias("v_n")), "v")
                     .withColumn("score", _score("a", "u_n", "v_n")))
        frontier = phrases
        while True:
            frontier *= 2
            # A language with fewer pairs than this is searched whole.
            cutoffs = keep(_best(pairs, frontier, F.desc("score")).groupBy("lang").agg(
                F.when(F.count("*") >= frontier, F.min("score")).otherwise(0).alias("cutoff")))
            open_pairs = keep(pairs.join(cutoffs, "lang"))
            reach = "1000000 * cast(a as decimal(20, 0)) >= cutoff * cast({} as decimal(20, 0))"
            triples = keep(_triples(docs, _bits(open_pairs, reach.format("u_n")), _bits(open_pairs, reach.format("v_n")),
                                    _bits(open_pairs, "score >= cutoff")).where(F.col("a") >= least_count))
            part = triples.select("u", "v", "a").unionByName(triples.select(F.col("v").alias("u"), F.col("w").alias("v"), "a"))
            longer = part.groupBy("u", "v").agg(F.max("a").alias("longer"))
            short = (open_pairs.where("score >= cutoff").join(longer, ["u", "v"], "left")
                     .where(f"longer is null or 100 * longer < {part_percent} * a")
                     .select("lang", "cutoff", "u", "v", F.concat_ws(" ", "u_word", "v_word").alias("phrase"), "a",
                             F.col("u_n").alias("l"), F.col("v_n").alias("r"), "score"))
            head = open_pairs.select("u", "v", "lang", "cutoff", "u_word", "u_n", "v_word", F.col("a").alias("uv_n"))
            tail = pairs.select(F.col("u").alias("v"), F.col("v").alias("w"), F.col("v_word").alias("w_word"),
                                F.col("v_n").alias("w_n"), F.col("a").alias("vw_n"))
            cuts = triples.join(head, ["u", "v"]).join(tail, ["v", "w"]).withColumn("cut", F.array_min(F.array(
                F.struct(_score("a", "u_n", "vw_n").alias("score"), F.lit(1).alias("k"), F.col("u_n").alias("l"), F.col("vw_n").alias("r")),
                F.struct(_score("a", "uv_n", "w_n").alias("score"), F.lit(2).alias("k"), F.col("uv_n").alias("l"), F.col("w_n").alias("r")))))
            long = cuts.where("cut.score >= cutoff").select(
                "lang", "cutoff", "u", "v", F.concat_ws(" ", "u_word", "v_word", "w_word").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
            best = keep(_best(short.unionByName(long), phrases, F.desc("score"), F.desc("a"), F.asc("phrase")))
            found = best.groupBy("lang").count()
            if cutoffs.where("cutoff > 0").join(found, "lang", "left").where(F.coalesce("count", F.lit(0)) < phrases).isEmpty():
                break
        return stored(best.join(totals, "lang").select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"), "collocations")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
