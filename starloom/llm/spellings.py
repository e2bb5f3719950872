"""Spelling variants: words of a corpus that differ by one character, led to their usual form.

Every prefix of a word is a node of a trie of all words, and every suffix a node
of a trie of the reversed words. Nodes are numbered, so a pair of integers (prefix
node, suffix node) stands for a word with a place in it:

* a word that skips the character between prefix and suffix, or
* a word that prefix and suffix make up whole.

Two words that skip at the same pair differ by one replaced character; one that
skips and one that is whole there differ by an inserted one. So equal pairs give
exactly the neighbours, and as a pair fixes all but one character, no pair has
more words than the alphabet has letters.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import scratch_tables, settled, stored
from starloom.llm.words import WordCodes, slices

SHORTEST, LEAST_COUNT, LEAD = 5, 3, 2
_TYPO_EVERY = 97
# Latin-1 letters, A-Z in lower case; all else is a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _mistyped(prefixes: list[bytes], rows: np.ndarray, words: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words lose a character in their text, and the checksum that tells which one.

    The checksum is the CRC-32 of prefix and word. It is linear: that of the prefix carried
    over the word's length, XOR that of the word, so each is taken once.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    utf8 = [w if w.isascii() else w.decode("latin-1").encode() for w in words]
    size = np.fromiter(map(len, utf8), np.int64, len(words))
    own = np.fromiter(map(zlib.crc32, utf8), np.int64, len(words))
    places, at = np.unique(rows * (int(size.max(initial=0)) + 1) + size[ids], return_inverse=True)
    start = [zlib.crc32(p) for p in prefixes]
    zeros = {int(n): bytes(n) for n in np.unique(size)}
    blank = {n: zlib.crc32(z) for n, z in zeros.items()}
    carried = np.fromiter((zlib.crc32(zeros[n], start[r]) ^ blank[n] for r, n in zip(*(
        x.tolist() for x in np.divmod(places, int(size.max(initial=0)) + 1)))), np.int64, len(places))
    checksum = carried[at] ^ own[ids]
    hit = np.flatnonzero(checksum % _TYPO_EVERY == 0)
    return hit, checksum[hit] % length[ids[hit]]


def _counted(shortest: int):
    """Counts of the words of each batch (columns doc_id, text)."""
    def run(batches):
        for batch in slices(batches, 1000):
            codes, parts = WordCodes(), []
            for text in batch.column(1).to_pylist():
                own = text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []
                parts.append(codes.encode(own, len(own)))
            words, ids = list(codes), np.concatenate(parts)
            rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            n = np.bincount(ids, minlength=len(words))
            hit, place = _mistyped([b"%d:" % i for i in batch.column(0).to_pylist()], rows, words, ids)
            changed = Counter()
            for i, at in zip(ids[hit].tolist(), place.tolist()):
                n[i] -= 1
                changed[words[i][:at] + words[i][at + 1:]] += 1
            changed.update({words[i]: int(n[i]) for i in np.flatnonzero(n)})
            kept = [(w.decode("latin-1"), c) for w, c in changed.items() if len(w) >= shortest]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([c for _, c in kept], pa.int64())],
                                             names=["word", "n"])
    return run


def typed_words(docs: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of all texts with simulated typing errors, and how often they occur.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. About one word in 97,
    chosen by a checksum of document and word, loses one character. ``docs`` has columns ``doc_id`` and ``text``;
    rows without an id or text have no words, and repeated rows count each time.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(_counted(shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _numbered_prefixes(words: DataFrame) -> DataFrame:
    """``word, place, nodes``: the trie node of each prefix, the empty one first, and the word's place in order.

    Words are sorted in ranges, and each task numbers the nodes that its range opens. Prefixes that
    lie across a border, at most a word's length for each border, get their numbers beforehand.
    """
    ordered = settled(words.select("word").repartitionByRange("word").sortWithinPartitions("word"))
    ends = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("word"), F.max("word")).orderBy("part").collect()
    shared = {"": -1}
    for before, after in pairwise(ends):
        for size in range(1, len(os.path.commonprefix([before[2], after[1]])) + 1):
            shared.setdefault(after[1][:size], -1 - len(shared))

    def run(batches):
        node = place = TaskContext.get().partitionId() << 40
        last, path = "", [-1]
        for batch in batches:
            nodes, own = [], batch.column(0).to_pylist()
            for word in own:
                same = len(os.path.commonprefix([last, word]))
                del path[same + 1:]
                for size in range(same + 1, len(word) + 1):
                    node += 1
                    path.append(shared.get(word[:size], node))
                nodes.append(list(path))
                last = word
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(range(place, place + len(own)), pa.int64()),
                                              pa.array(nodes, pa.list_(pa.int64()))], names=["word", "place", "nodes"])
            place += len(own)

    return ordered.mapInArrow(run, "word string, place long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, place, n, n_near, near_place, near_n``: each word's neighbours and the most frequent one.

    ``words`` has distinct, non-null words and counts ``n``. ``place`` is a word's number in code-point order, which settles ties.
    """
    ahead = _numbered_prefixes(words)
    behind = _numbered_prefixes(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("ends"))
    words = stored(words.join(ahead, "word").join(behind, "word"), "spellings")
    # Of equal characters in a row only the first counts as left out, so a pair of words meets once.
    places = F.expr("""flatten(transform(sequence(0, length(word)), i -> filter(array(
        struct(nodes[i] as p, ends[length(word) - i] as s, 'whole' as kind),
        struct(nodes[i] as p, get(ends, length(word) - i - 1) as s,
               if(i > 0 and substr(word, i, 1) = substr(word, i + 1, 1), 'again', 'skips') as kind)), x -> x.s is not null)))""")
    met = (words.select("place", "n", F.explode(places).alias("at")).groupBy("at.p", "at.s")
           .agg(F.collect_list(F.struct((-F.col("n")).alias("less"), "place", "at.kind")).alias("all")).where("size(all) > 1"))
    near = F.expr("""transform(all, x -> struct(x.place as place, transform(filter(all, y -> y.place <> x.place and case
        when x.kind = 'whole' then y.kind = 'skips' when y.kind = 'whole' then x.kind = 'skips' else true end),
        y -> struct(y.less as less, y.place as place)) as near))""")
    found = (met.select(F.explode(near).alias("x")).where("size(x.near) > 0").groupBy("x.place")
             .agg(F.sum(F.size("x.near")).alias("n_near"), F.min(F.array_min("x.near")).alias("best")))
    return words.select("word", "place", "n").join(found, "place", "left").select(
        "word", "place", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("best.place").alias("near_place"), (-F.col("best.less")).alias("near_n"))


def spelling_forms(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (distinct words and their counts ``n``).

    A word's form is its most frequent neighbour, if that is at least ``lead`` times as frequent; of equal ones
    the first in code-point order. Following forms ends at the root; a word without a form is its own.
    No words give an empty result.
    """
    with scratch_tables(words.sparkSession, "spellings") as keep:
        near = keep(near_words(keep(words.select("word", "n"))))
        forms = near.where(F.col("near_n") >= lead * F.col("n")).select("place", F.col("near_place").alias("form"), F.col("near_n").alias("form_n"))
        # Each pass doubles how far a word looks ahead. Counts grow on the way, so it ends.
        roots = keep(forms.select("place", F.col("form").alias("root")))
        while True:
            ahead = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
            farther = keep(roots.join(ahead, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
            roots = farther.select("place", "root")
            if farther.where("moved").isEmpty():
                break
        text = lambda c: near.select(F.col("place").alias(c), F.col("word").alias(f"{c}_word"))
        return stored(near.join(forms, "place", "left").join(roots, "place", "left").join(text("form"), "form", "left").join(text("root"), "root", "left")
                      .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"), "spelling-forms")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents, each with its usual spelling."""
    return spelling_forms(typed_words(spark.read.parquet(f"{folder}/documents.parquet")))
