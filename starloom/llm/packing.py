"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and a rest. Packing
then runs in bulk steps instead of one document at a time:

* pieces are range-sorted by length over the cluster, so each has a rank among
  those of its length, from one count per partition and length;
* from the longest length down, a sweep gives each piece the successor of its
  length among the open gaps, the smallest gap that holds it. Pieces of one
  length compete for the same gaps; rank decides, the first piece takes the
  first sequence with that gap, and so on;
* the gaps are updated and the sweep goes on with the pieces left over, until
  no gap fits them and new sequences are opened.

Pieces of one length are alike, as are sequences with one gap, so a sweep
works on runs of them. The runs depend on the capacity and not on the number of
documents; each piece finds its run by its rank where it lies.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import settled
from starloom.llm.tokens import MOST_PIECES, PieceEncoder, default_tokenizer, encode_documents, tokenizer_text

CAPACITY = 4096


def best_fit_runs(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, np.ndarray]:
    """Where the pieces of each length go, as runs over their ranks.

    A run (first rank, first sequence, offset, pieces per sequence) puts
    consecutive ranks into consecutive sequences at the same offset.
    """
    open_gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []  # gaps with a sequence, ascending
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    opened = 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not open_gaps[gap]:
                insort(sizes, gap)
            open_gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank, own = counts[length], 0, []
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = open_gaps[gap].pop()
                if not open_gaps[gap]:
                    del sizes[at]
                taken = min(left, number)
                leave(gap, first + taken, number - taken)
                own.append((rank, first, capacity - gap, 1))
                leave(gap - length, first, taken)
            else:
                each = min(left, capacity // length)
                number = left // each
                taken = number * each
                own.append((rank, opened, 0, each))
                leave(capacity - each * length, opened, number)
                opened += number
            rank, left = rank + taken, left - taken
        runs[length] = np.array(own, np.int64)
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                 id_column: str = "doc_id", text_column: str = "text", known: int = MOST_PIECES) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's pieces.

    A null or empty text is one piece that holds the end id only. Workers keep the ids of up to about ``known``
    words; fewer take less memory and more time.
    """
    content = tokenizer_text(tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches):
        encoder = PieceEncoder.of_worker(content, known)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                ids, bounds = encode_documents(encoder, part.column(1).to_pylist(), end_id)
                number = -(-np.diff(bounds) // capacity)
                doc = np.repeat(np.arange(part.num_rows), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(np.diff(bounds)[doc] - start, capacity)
                first = bounds[doc] + start
                sums = [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(first, length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())], names=names)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is put in and its ``offset`` there.

    Every piece has a ``length`` from 1 to ``capacity``. Equal rows are packed
    one by one; an empty table stays empty.
    """
    order = [F.col("length").desc(), F.col("doc_id"), F.col("piece")]
    # Settled first: finding the ranges reads the pieces twice.
    ranged = settled(settled(pieces).repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("part", F.spark_partition_id())
    first_rank: dict[tuple[int, int], int] = {}
    counts: dict[int, int] = defaultdict(int)
    for row in sorted(ranged.groupBy("part", "length").count().collect()):
        first_rank[row["part"], row["length"]] = counts[row["length"]]
        counts[row["length"]] += row["count"]
    runs = best_fit_runs(counts, capacity)

    def run(batches):
        seen: dict[int, int] = {}
        for batch in batches:
            length = np.asarray(batch.column("length"))
            part = np.asarray(batch.column("part"))
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            cuts = np.flatnonzero(np.r_[True, length[1:] != length[:-1], True]) if len(length) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                n = int(length[a])
                rank = seen.setdefault(n, first_rank[int(part[a]), n]) + np.arange(b - a)
                seen[n] += b - a
                own = runs[n]
                own = own[np.searchsorted(own[:, 0], rank, side="right") - 1]
                place = rank - own[:, 0]
                sequence[a:b] = own[:, 1] + place // own[:, 3]
                offset[a:b] = own[:, 2] + place % own[:, 3] * n
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranged.select("doc_id", "piece", "start", "length", "ids_crc32", "part").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, known: int = MOST_PIECES) -> DataFrame:
    """Documents as pieces of at most ``CAPACITY`` tokens, packed into sequences."""
    return pack(token_pieces(docs, default_tokenizer("word_bpe_49k.json"), known=known))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
