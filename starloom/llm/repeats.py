"""Passages that repeat across documents or within one, removed but for their first place.

A window is a fixed number of words in a row. Each word in a window that
stands earlier, too, is removed.

*Reference shards.* Each window has an anchor, the smallest hash of its
eight-word runs, so equal windows have equal anchors. Only windows whose anchor stands in
two places can repeat. Such an anchor belongs to the section of text where it
stands first, and all windows with anchors of one section form a shard: runs of them are
its pieces of documents.

*Suffix automata.* A task streams a shard's pieces in document order through a
suffix automaton of the shard's text so far. It gives the length of the longest match
that ends at each word; from a window's length on, the match is a repeat. The
automaton grows by new text only, so thousands of near copies leave it as small as one.

An anchor with very many places, such as a license line's, would make one shard too
large. Its windows are compared by 128-bit hashes instead, which Spark aggregates before it
shuffles. Texts that are equal as a whole are reduced to their first document beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import scratch_tables, stored
from starloom.llm.words import MIX, WordCodes, look_up, offsets, scramble, slices, word_hashes

WINDOW = 20
_ANCHOR = 8  # words whose hash can be an anchor
_SECTION = 1000  # words of a document that share a shard
_MANY = 256  # places of an anchor beyond which windows are hashed


class SuffixAutomaton:
    """All runs of words in the texts added so far; state 0 is the empty run."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.size = [-1], [0]

    def _new(self, size: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _exact(self, state: int, word, target: int) -> int:
        """The state of exactly ``state``'s longest run and ``word``, split off ``target`` if that holds longer runs."""
        size = self.size[state] + 1
        if self.size[target] == size:
            return target
        part = self._new(size, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def add(self, last: int, word) -> int:
        """Lengthen a text by a word. ``last`` is the state of the text, 0 for a new one; returns the new state."""
        known = self.next[last].get(word)
        if known is not None:
            return self._exact(last, word, known)
        new, state = self._new(self.size[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, word, self.next[state][word])
        return new

    def match(self, state: int, length: int, word) -> tuple[int, int]:
        """The longest run that ends with ``word``, given the longest one before it."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.size[state]
        found = self.next[state].get(word)
        return (0, 0) if found is None else (found, length + 1)

    def settle(self, state: int, length: int) -> int:
        """The state of a match after the automaton has grown, which may have split it."""
        while state and self.size[self.link[state]] >= length:
            state = self.link[state]
        return state


def repeated_spans(words: list, window: int, seen: SuffixAutomaton) -> list[tuple[int, int]]:
    """Spans of ``words`` made of windows that ``seen`` holds or that start earlier in ``words``. New windows are added to ``seen``."""
    spans, state, length, last = [], 0, 0, None
    for at, word in enumerate(words):
        state, length = seen.match(state, length, word)
        start = at - window + 1
        if start < 0:
            continue
        if length >= window:
            last = None
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], at + 1)
            else:
                spans.append((start, at + 1))
            continue
        if last is None:
            last = 0
            for earlier in words[start:at]:
                last = seen.add(last, earlier)
            state, length = seen.match(last, window - 1, word)
        last = seen.add(last, word)
        state = seen.settle(state, length)
    return spans


def _runs(one: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Polynomial hash of each ``size`` values in a row."""
    if size == 1:
        return one
    half = _runs(one, size // 2, factor)
    step = size // 2
    out = half[:-step] * np.uint64(pow(factor, step, 1 << 64)) + half[step:]
    return out[:-1] * np.uint64(factor) + one[size - 1:] if size % 2 else out


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` values in a row."""
    step = 1
    while 2 * step <= size:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:step - size], values[size - step:]) if size > step else values


class _Windows:
    """The windows of a batch of texts, laid end to end, with their anchors."""

    def __init__(self, texts: list[bytes | None], window: int):
        self.words, sizes = [], []
        for text in texts:
            own = text.split() if text else []
            self.words += own
            sizes.append(len(own))
        codes = WordCodes()
        ids = codes.encode(self.words, len(self.words))
        self.starts = offsets(np.array(sizes, np.int64))
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        size = min(_ANCHOR, (window + 1) // 2)
        self.spread = window - size + 1  # places in a window where its anchor can be
        if len(ids) < window:
            self.hashes = self.runs = self.anchors = np.zeros(0, np.uint64)
            self.whole = np.zeros(0, bool)
            return
        self.hashes = scramble(word_hashes(list(codes)))[ids]
        self.runs = scramble(_runs(self.hashes, size, int(MIX[0])))
        self.anchors = _least(self.runs, self.spread)
        self.whole = np.arange(window, len(ids) + 1) <= self.starts[1:][self.row[:len(ids) - window + 1]]


def _anchor_places(window: int):
    """Where anchors stand (columns doc_id, text)."""
    def run(batches):
        for batch in slices(batches):
            found = _Windows(batch.column(1).to_pylist(), window)
            if len(found.anchors):
                # A run is an anchor if it is the smallest of any whole window around it.
                used = np.pad(np.where(found.whole, found.anchors, np.uint64(0)), found.spread - 1)
                at = np.flatnonzero((~_least(~used, found.spread) == found.runs) & (found.runs != 0))
                row = found.row[at]
                yield pa.RecordBatch.from_arrays([pa.array(found.runs[at].view(np.int64)), batch.column(0).take(pa.array(row)),
                                                  pa.array(at - found.starts[row])], names=["anchor", "doc_id", "place"])
    return run


def _pieces(window: int):
    """Runs of windows by shard, and the hashes of windows with very common anchors.

    Columns are doc_id, part, text and ``known``, a list of anchors that repeat and their shards.
    """
    def run(batches):
        for batch in slices(batches):
            found = _Windows(batch.column(2).to_pylist(), window)
            known = batch.column(3).flatten()
            anchors, first = np.unique(np.asarray(known.field(0)).view(np.uint64), return_index=True)
            at, hit = look_up(anchors, found.anchors)
            if not len(anchors) or not len(hit):
                continue
            shard = np.asarray(known.field(1))[first][at]
            hit &= found.whole
            near, common = np.flatnonzero(hit & (shard != 0)), np.flatnonzero(hit & (shard == 0))
            new = np.flatnonzero(np.r_[True, (np.diff(near) != 1) | (np.diff(shard[near]) != 0)][:len(near)])
            start, end = near[new], near[np.r_[new[1:], len(near)][:len(new)] - 1] + window
            texts = [b" ".join(found.words[a:b]) for a, b in zip(start.tolist(), end.tolist())] + [None] * len(common)
            places = np.r_[start, common]
            row = found.row[places]
            key = [_runs(found.hashes, window, int(MIX[i]))[common].view(np.int64) if len(common) else common for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[shard[start], key[0]]), pa.array(np.r_[np.zeros(len(start), np.int64), key[1]]),
                 batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(places - found.starts[row]),
                 pa.array(texts, pa.binary())], names=["shard", "more", "doc_id", "part", "start", "words"])
    return run


def _matched(window: int):
    """Repeated spans of pieces (columns shard, doc_id, part, start, words), which come in order."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        shard, seen = None, SuffixAutomaton()
        for batch in batches:
            rows, spans = [], []
            for i, (own, start, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 3, 4)))):
                if own != shard:
                    shard, seen = own, SuffixAutomaton()
                for a, b in repeated_spans(words.split(b" "), window, seen):
                    rows.append(i)
                    spans.append((start + a, start + b))
            a, b = np.array(spans, np.int64).reshape(-1, 2).T
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(1).take(at), batch.column(2).take(at), pa.array(a), pa.array(b)],
                                             names=["doc_id", "part", "start", "end"])
    return run


def _without(window: int):
    """Texts without their repeated spans (columns doc_id, text, spans). Null spans mean a copy of an earlier text."""
    def run(batches):
        for batch in slices(batches):
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.split() if text else []
                n = len(words)
                if spans is None:
                    words = words if n < window else []
                elif spans:
                    gone = np.zeros(n + 1, np.int64)
                    np.add.at(gone, [s["start"] for s in spans], 1)
                    np.add.at(gone, [s["end"] for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                out.append((n, n - len(words), b" ".join(words)))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])
    return run


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text's words, joined by a space, without repeats.

    Words are separated by ASCII white space and compared as they are. A window of ``window`` words repeats if its
    words also start at a smaller ``doc_id`` or earlier in the same text. Null and empty texts
    have no words. Rows without an id are left out; equal rows give equal results, and different texts
    with one id count as documents in a fixed order. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                                                   F.hash("text").alias("part"))
    binary = F.col("text").cast("binary").alias("text")
    with scratch_tables(docs.sparkSession, "repeats") as keep:
        texts = keep(docs.groupBy("text", "part").agg(F.min("doc_id").alias("doc_id")))
        anchors = keep(texts.select("doc_id", binary).mapInArrow(_anchor_places(window), "anchor long, doc_id long, place long"))
        first = F.min(F.struct("doc_id", "place"))
        shards = keep(anchors.groupBy("anchor").agg(F.count("*").alias("n"), first.alias("first")).where("n > 1").select(
            "anchor", F.when(F.col("n") > _MANY, 0).otherwise(F.xxhash64("first.doc_id", F.floor(F.col("first.place") / _SECTION))).alias("shard")))
        known = keep(anchors.select("anchor", "doc_id").join(shards, "anchor").groupBy("doc_id").agg(
            F.collect_set(F.struct("anchor", "shard")).alias("known")))
        pieces = keep(texts.join(known, "doc_id").select("doc_id", "part", binary, "known").mapInArrow(
            _pieces(window), "shard long, more long, doc_id long, part int, start long, words binary"))
        order = ["shard", "doc_id", "part", "start"]
        spans = keep(pieces.where("words is not null").select(*order, "words").repartition("shard").sortWithinPartitions(*order)
                     .mapInArrow(_matched(window), "doc_id long, part int, start long, end long"))
        common, place = pieces.where("words is null"), F.struct("doc_id", "part", "start")
        earlier = common.groupBy("shard", "more").agg(F.min(place).alias("first"))
        hashed = common.join(earlier, ["shard", "more"]).where(place > F.col("first")).select(
            "doc_id", "part", "start", (F.col("start") + window).alias("end"))
        # A text that isn't the first of its kind has no row here.
        found = keep(texts.select("doc_id", "part", F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))
                     .unionByName(spans).unionByName(hashed).groupBy("doc_id", "part")
                     .agg(F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", "end"))).alias("spans")))
        return stored(docs.join(found, ["doc_id", "part"], "left").select("doc_id", binary, "spans").mapInArrow(
            _without(window), "doc_id long, n_words long, n_removed long, text string"), "without-repeats")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's kept words as a checksum, after passages of 20 words or more that stand earlier are removed."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
