"""Web archives (WARC): writing pages, and reading archives of any size in splits.

*Writing.* Every page becomes a record. Of pages with equal payloads of at
least 1000 bytes, the one with the largest id is stored whole and the others
are revisits that name it. Records are lines of Spark's text writer, so a
failed task leaves no partial file.

*Reading.* ``WARC/1.0`` can also stand inside a payload, so a file can't be cut
at every occurrence. Tasks read splits of a file and emit each occurrence as a
candidate with the place where its successor must start, from its stated
length. Only what the chain from the file's start reaches is a record: chains are
followed inside each split, then by pointer jumping between splits. Payloads that
hold the magic themselves are put together again from their pieces.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import settled
from starloom.sources.store import new_run_dir

MAGIC = b"WARC/1.0\r\n"
LEAST_REVISIT_BYTES = 1000
_ID = "<urn:x-page:%s>"


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> None:
    """Write each row as a record; a null payload is empty, a null id or url is left blank."""
    spark = pages.sparkSession
    pages = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                         F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn("n", F.octet_length("payload"))
    repeated = new_run_dir(spark, "repeated-payloads")
    (pages.where(F.col("n") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("whole"), F.count("*").alias("held"))
     .where("held > 1").select("digest", "whole").write.parquet(repeated))
    pages = pages.join(spark.read.schema("digest string, whole long").parquet(repeated), "digest", "left")
    revisit = F.col("whole").isNotNull() & (F.col("n") >= LEAST_REVISIT_BYTES) & ~F.col("id").eqNullSafe(F.col("whole"))
    name = lambda c: F.format_string(_ID, F.coalesce(F.col(c).cast("string"), F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    # A space ends the url, so that no header line can end in the magic.
    record = F.concat(
        F.lit(MAGIC.decode() + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name("id"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"), F.lit(" "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), name("whole"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    pages.select(record.alias("value")).write.option("lineSep", "\n").text(path)


_HEADER = re.compile(rb"^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$", re.M)
_RECORD = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")
_RECORD_NAMES = [x.split()[0] for x in _RECORD.split(", ")]


def _headers(block: bytes) -> dict[bytes, bytes]:
    return {k.lower(): v for k, v in _HEADER.findall(block)}


def parse_record(content: bytes, with_payload: bool) -> tuple:
    """The columns of ``_RECORD`` from a record's bytes after the magic."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[:int(fields.get(b"content-length", b"0"))]
    size, payload = None, block
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _headers(http).get(b"content-length")
    kind = fields.get(b"warc-type", b"")
    if kind == b"revisit":
        digest, size, payload = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha1:").decode(), int(size or 0), None
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    text = lambda k: fields[k].decode("utf-8", "replace") if k in fields else None
    return (text(b"warc-record-id"), kind.decode("ascii", "replace"), text(b"warc-target-uri"), text(b"warc-refers-to"), size, digest,
            payload if with_payload else None)


_CANDIDATE = "file string, split long, at long, size long, next long, whole boolean, " + _RECORD


def _candidates(with_payload: bool, pieces: bool = False):
    """Rows for the stretches between magics; offsets count from the split's first."""
    def run(batches):
        place, at = None, 0
        for batch in batches:
            rows = []
            for file, split, value in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if place != (file, split):
                    place, at = (file, split), 0
                value = value or b""
                if pieces:
                    rows.append((file, split, at, value))
                else:
                    end = value.find(b"\r\n\r\n")
                    size = _headers(value[:end]).get(b"content-length", b"") if end >= 0 else b""
                    after = at + end + 4 + int(size) + 4 if size.isdigit() and len(size) < 18 else None
                    whole = after == at + len(value)
                    rows.append((file, split, at, len(value), after, whole,
                                 *(parse_record(value, with_payload) if whole else [None] * 7)))
                at += len(value) + len(MAGIC)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES if pieces else _TYPES)],
                                             names=_PIECE_NAMES if pieces else _NAMES) if rows else _EMPTY[pieces]

    return run


_OF = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
_PIECE = "file string, split long, at long, piece binary"
_NAMES, _TYPES = zip(*((n, _OF[t]) for n, t in (x.split() for x in _CANDIDATE.split(", "))))
_PIECE_NAMES, _PIECE_TYPES = zip(*((n, _OF[t]) for n, t in (x.split() for x in _PIECE.split(", "))))
_EMPTY = [pa.RecordBatch.from_arrays([pa.array([], t) for t in ts], names=ns)
          for ns, ts in ((_NAMES, _TYPES), (_PIECE_NAMES, _PIECE_TYPES))]


def _exits(split: pa.Table) -> pa.Table:
    """Where the chain from each candidate of a split leaves it, by pointer jumping."""
    split = split.sort_by("start")
    start, after = (np.asarray(split.column(c)) for c in ("start", "after"))
    jump = np.minimum(np.searchsorted(start, after), len(start) - 1)
    jump = np.where(start[jump] == after, jump, np.arange(len(start)))
    while (further := jump[jump]).tolist() != jump.tolist():
        jump = further
    return pa.table({"file": split.column("file"), "start": pa.array(start), "leaves": pa.array(after[jump])})


def _reached(split: pa.Table) -> pa.Table:
    """The candidates on the chain from the split's entries."""
    split = split.sort_by("start")
    start, after, on = (np.asarray(split.column(c)) for c in ("start", "after", "entry"))
    on, expected = on.copy(), -1
    for i in range(len(start)):
        on[i] |= start[i] == expected
        if on[i]:
            expected = after[i]
    return pa.table({"file": split.column("file"), "start": pa.array(start), "after": pa.array(after)}).filter(pa.array(on))


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record: its id, type, url, the record it refers to, and its payload's
    size, SHA-1 (lower-case hex) and, if asked for, bytes."""
    lines = (spark.read.option("lineSep", MAGIC.decode()).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     F.col("value").cast("binary").alias("value")))
    found = settled(lines.mapInArrow(_candidates(with_payload), _CANDIDATE))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (found.groupBy("file", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("held"))
              .select("file", "split", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base")))
    # A record starts with the magic, which stands before its stretch; so does its successor.
    placed = found.join(splits, ["file", "split"]).withColumn("start", F.col("base") + F.col("at") - len(MAGIC)).where("start >= 0")
    chain = settled(placed.where("next is not null").select("file", "split", "start", (F.col("base") + F.col("next")).alias("after")))

    # Between splits: entries are the file's start and whatever a chain can leave to.
    exits = settled(chain.groupBy("file", "split").applyInArrow(_exits, "file string, start long, leaves long"))
    gates = exits.join(exits.select("file", F.col("leaves").alias("start")).distinct(), ["file", "start"], "left_semi")
    entries = exits.where("start = 0").select("file", "start")
    jumps = settled(exits.where("start = 0").unionByName(gates).distinct())
    while not jumps.isEmpty():
        reached = entries.join(jumps, ["file", "start"]).select("file", F.col("leaves").alias("start"))
        entries = settled(entries.unionByName(reached).distinct())
        onward = jumps.select("file", F.col("start").alias("leaves"), F.col("leaves").alias("further"))
        jumps = settled(jumps.join(onward, ["file", "leaves"]).select("file", "start", F.col("further").alias("leaves")))

    marked = chain.join(entries.withColumn("entry", F.lit(True)), ["file", "start"], "left").select(
        "file", "split", "start", "after", F.coalesce("entry", F.lit(False)).alias("entry"))
    records = settled(marked.groupBy("file", "split").applyInArrow(_reached, "file string, start long, after long"))
    whole = placed.where("whole").join(records, ["file", "start"], "left_semi").select(*_RECORD_NAMES)

    # Records whose payload holds the magic: all stretches from their start to their end.
    broken = placed.where("not whole or next is null").join(records, ["file", "start"], "left_semi").select("file", "start")
    if broken.isEmpty():
        return whole
    inner = placed.join(records, ["file", "start"], "left_anti").select("file", "split", "at", "start", F.lit(None).cast("long").alias("owner"))
    owners = (placed.join(records, ["file", "start"], "left_semi").where("not whole")
              .select("file", "split", "at", "start", F.col("start").alias("owner")))
    owned = inner.unionByName(owners).withColumn("owner", F.last("owner", ignorenulls=True).over(
        Window.partitionBy("file").orderBy("start")))
    pieces = lines.mapInArrow(_candidates(False, pieces=True), _PIECE).join(owned, ["file", "split", "at"])
    joined = pieces.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("parts"))

    def parse(batches):
        for batch in batches:
            rows = [parse_record(MAGIC.join(p["piece"] for p in parts), with_payload) for parts in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, _TYPES[6:])], names=_RECORD_NAMES)

    return whole.unionByName(joined.select("parts").mapInArrow(parse, _RECORD))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, and list the records read back from them."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '([0-9-]+)>$', 1) as bigint)")
    return read_archives(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", number("refers_to").alias("refers_to"))
