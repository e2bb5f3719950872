"""Token ids in files of compressed byte or bit planes.

One file holds the ids of consecutive documents::

    block, line feed      for each block of up to BLOCK ids
    index, line feed      zstd-compressed; see below
    tail, line feed       index size as u64, then the 8 bytes of MAGIC

A block holds its ids as little-endian u32 values, transposed: first byte (or bit) 0 of
all ids, then byte 1, and so on. Ids are small and frequent ones smaller, so
high planes are nearly constant. Each plane is a zstd frame of its own. The
index is the chunk index (offset of each block, sizes of its planes, number
of its ids) and the document index (id and number of tokens of each document). A
reader can thus decode the blocks that hold a range of ids and no others.

Files are written by Spark's text writer and read as binary files, so they
can lie in any store that Spark reaches and failed tasks leave none behind.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import settled
from starloom.llm.tokens import PieceEncoder, default_tokenizer, encode_documents, tokenizer_text
from starloom.sources.store import new_run_dir

MAGIC = b"IDPLANE1"
BLOCK = 1 << 17
_TAIL = struct.Struct("<Q8s")


def split_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of a block: 4 of bytes, or 32 of bits."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        raw = np.packbits(np.unpackbits(raw, axis=1, bitorder="little"), axis=0)
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in raw.T]


def join_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block, from its compressed planes."""
    expand = zstandard.ZstdDecompressor().decompress
    raw = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        raw = np.packbits(np.unpackbits(raw, axis=0)[:n], axis=1, bitorder="little")
    return np.ascontiguousarray(raw).view("<u4").reshape(-1)


class PlaneWriter:
    """Cuts a stream of documents into blocks; yields a file's lines."""

    def __init__(self, bits: bool = False, block: int = BLOCK):
        self._bits, self._block = bits, block
        self._rest = np.zeros(0, np.uint32)
        self._at, self._chunks, self._docs = 0, [], []

    def _line(self, ids: np.ndarray) -> bytes:
        planes = split_planes(ids, self._bits)
        self._chunks.append([self._at, len(ids), *map(len, planes)])
        line = b"".join(planes)
        self._at += len(line) + 1
        return line

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
        self._docs.append(np.stack([doc_ids, sizes]))
        ids = np.concatenate([self._rest, ids])
        whole = len(ids) // self._block * self._block
        self._rest = ids[whole:]
        for at in range(0, whole, self._block):
            yield self._line(ids[at:at + self._block])

    def close(self):
        if len(self._rest):
            yield self._line(self._rest)
        if self._docs:
            docs = np.concatenate(self._docs, axis=1)
            chunks = np.array(self._chunks, np.int64)
            index = zstandard.ZstdCompressor().compress(
                struct.pack("<QQQ", docs.shape[1], *chunks.shape) + docs.tobytes() + chunks.tobytes())
            yield index
            yield _TAIL.pack(len(index), MAGIC)


def read_index(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(document ids, numbers of tokens) and the chunk index of a file."""
    size, magic = _TAIL.unpack(content[-_TAIL.size - 1:-1])
    if magic != MAGIC:
        raise ValueError("not a file of token-id planes, or cut short")
    end = len(content) - _TAIL.size - 2
    index = zstandard.ZstdDecompressor().decompress(content[end - size:end])
    n, rows, width = struct.unpack_from("<QQQ", index)
    numbers = np.frombuffer(index, np.int64, offset=24)
    return numbers[:2 * n].reshape(2, n), numbers[2 * n:].reshape(rows, width)


def read_ids(content: bytes, chunks: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a file, from the blocks that hold them."""
    ends = np.cumsum(chunks[:, 1])
    last = int(ends[-1]) if last is None else last
    parts, base = [np.zeros(0, np.uint32)], None
    for (at, n, *planes), end in zip(chunks.tolist(), ends.tolist()):
        if end > first and end - n < last:
            base = end - n if base is None else base
            cuts = at + np.concatenate([[0], np.cumsum(planes)])
            parts.append(join_planes([content[a:b] for a, b in zip(cuts[:-1], cuts[1:])], n))
    return np.concatenate(parts)[first - (base or 0):last - (base or 0)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, bits: bool = False,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts and write their ids in ascending document order.

    A null text is empty; each document ends with ``end_id``. Documents of one
    id stand next to each other.
    """
    content = tokenizer_text(tokenizer)

    def run(batches):
        encoder, writer = PieceEncoder.of_worker(content), PlaneWriter(bits)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, bounds = encode_documents(encoder, part.column(1).to_pylist(), end_id)
                for line in writer.add(np.asarray(part.column(0)), np.diff(bounds), ids):
                    yield pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], names=["line"])
        for line in writer.close():
            yield pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], names=["line"])

    (docs.where(F.col(id_column).isNotNull())
     .select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "line binary")
     .select(F.col("line").cast("string").alias("value")).write.option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files.

    ``start`` counts the ids of all documents before it, over all files. Files
    hold ascending ranges of documents, so a sum over files, one row each, gives
    the ids before a file.
    """
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                if not content:
                    continue
                (doc, size), chunks = read_index(content)
                ids, ends = read_ids(content, chunks), np.cumsum(size)
                sums = [zlib.crc32(ids[b - n:b].tobytes()) for b, n in zip(ends, size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(ends - size), pa.array(size), pa.array(sums, pa.int64()),
                     pa.array(np.full(len(doc), doc[0]))], names=["doc_id", "own_start", "n_tokens", "ids_crc32", "file"])

    files = spark.read.format("binaryFile").load(path).select("content")
    docs = settled(files.mapInArrow(run, "doc_id long, own_start long, n_tokens long, ids_crc32 long, file long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = docs.groupBy("file").agg(F.sum("n_tokens").alias("held")).select(
        "file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return docs.join(totals, "file").select("doc_id", (F.col("before") + F.col("own_start")).alias("start"),
                                            "n_tokens", "ids_crc32")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, and describe what they hold."""
    path = new_run_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, default_tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path)
