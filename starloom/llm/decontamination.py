"""Finding benchmark items that occur in documents, up to a few edits.

An occurrence of an item of ``m`` bytes with at most ``e`` edits shares at
least ``m + 1 - q - q * e`` of the item's q-grams, on diagonals (place in the
document minus place in the item) no more than ``e`` apart: the q-gram lemma.
Each document is scanned once for q-grams of any item; hits are counted per item in
bands of diagonals that overlap by half, so every occurrence lies whole in one
band. Bands that reach the count are verified by a banded alignment.

Case (A-Z) and the amount of white space are ignored. Items are scanned for in
groups of bounded size, so what is sent to the tasks has a bound, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import MIX, look_up

Q = 16
EDIT_SHARE = 0.05  # edits allowed, as a share of the item's length
_GROUP_BYTES = 8 << 20
_SCAN_BYTES = 1 << 20
_FILTER_BITS = 23


def plain(text: bytes | None) -> bytes:
    """A-Z in lower case, white space as single spaces."""
    return b" ".join(text.lower().split()) if text else b""


def edit_budget(m: int) -> int:
    """Edits allowed in an item of ``m`` bytes, such that a shared q-gram remains."""
    return max(0, min(int(m * EDIT_SHARE), (m - Q) // Q))


def _grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    mixed = words[:n] * MIX[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += words[8:8 + n]
    mixed *= MIX[1]
    return mixed


def banded_distance(item: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``region``, and where it ends.

    None if more than ``most``. The occurrence starts within the first
    ``2 * most + 1`` places of the region, so only a band of diagonals is filled.
    """
    far = len(item) + 1
    text = np.frombuffer(region, np.uint8)
    steps = np.arange(4 * most + 1)
    # row[k]: cost of the item's first i bytes, ending before region[i + k - most]
    row = np.where((steps >= most) & (steps <= 3 * most), 0, far)
    for i, byte in enumerate(item):
        at = i + steps - most
        inside = (at >= 0) & (at < len(text))
        same = np.zeros(len(steps), bool)
        same[inside] = text[at[inside]] == byte
        now = np.minimum(np.where(inside, row + ~same, far), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(now - steps) + steps
    best = int(np.argmin(row))
    return (int(row[best]), min(len(item) + best - most, len(region))) if row[best] <= most else None


class ItemIndex:
    """The q-grams of a group of items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        grams = [_grams(t) for t in self.texts]
        sizes = [len(g) for g in grams]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.first, self.held = np.unique(keys[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(items)), sizes)[order]
        self.place = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.edits = np.array([edit_budget(len(t)) for t in self.texts], np.int64)
        self.need = np.array([max(1, len(t) + 1 - Q - Q * e) for t, e in zip(self.texts, self.edits)], np.int64)
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each item's best occurrence in a plain text."""
        found: dict[int, tuple[int, int, int]] = {}
        hits = []
        for at in range(0, max(len(text) - Q + 1, 0), _SCAN_BYTES):
            grams = _grams(text[at:at + _SCAN_BYTES + Q - 1])
            near = np.flatnonzero(self.known[grams >> np.uint64(64 - _FILTER_BITS)])
            key, known = look_up(self.keys, grams[near])
            hits.append((near[known] + at, key[known]))
        if not hits or not sum(len(h) for h, _ in hits):
            return
        place, key = (np.concatenate(x) for x in zip(*hits))
        held = self.held[key]
        entry = np.repeat(self.first[key] - np.cumsum(held) + held, held) + np.arange(held.sum())
        item = self.item[entry]
        diagonal = np.repeat(place, held) - self.place[entry] + len(text) + 2 ** 20
        half = self.edits[item] + 1
        for shift in (0, 1):
            band = (diagonal + shift * half) // (2 * half)
            groups, count = np.unique(np.stack([item, band]), axis=1, return_counts=True)
            for i, b in groups[:, count >= self.need[groups[0]]].T:
                most, wanted = int(self.edits[i]), self.texts[i]
                low = int(b * 2 * (most + 1) - shift * (most + 1)) - len(text) - 2 ** 20
                start = max(0, low - most)
                region = text[start:low + 4 * most + 2 + len(wanted)]
                exact = region.find(wanted)
                if exact >= 0:
                    match = (start + exact, start + exact + len(wanted), 0)
                else:
                    places = range(0, max(1, low + 3 * most + 2 - start), 2 * most + 1) if most else ()
                    best = min(((x[0], s + x[1]) for s in places if (x := banded_distance(wanted, region[s:], most))),
                               default=None)
                    if best is None:
                        continue
                    end = min(len(text), start + best[1])
                    match = (max(0, end - len(wanted)), end, best[0])
                if i not in found or match[2] < found[i][2]:
                    found[i] = match
        for i, (a, b, edits) in sorted(found.items()):
            yield i, a, b, edits


def item_groups(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int, bytes]]]:
    """Items of at least Q bytes in groups of at most ``_GROUP_BYTES``, streamed."""
    group, held = [], 0
    rows = items.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    for item, text in rows.toLocalIterator():
        text = plain(bytes(text))
        if len(text) < Q or item is None:
            continue
        if held + len(text) > _GROUP_BYTES and group:
            yield group
            group, held = [], 0
        group.append((item, text))
        held += len(text)
    if group:
        yield group


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, start, end, edits``: one row per document row and item found.

    ``start`` and ``end`` are byte offsets in the text as :func:`plain` gives it;
    with edits, ``start`` is exact to the edit budget. Null and empty texts match nothing, items without an id or
    shorter than Q bytes identify nothing, and empty tables give no rows.
    """
    schema = "doc_id long, item_id long, start long, end long, edits int"
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for group in item_groups(items, item_id, item_text):
        found = found.unionByName(texts.mapInArrow(_searcher(group), schema))
    return found


def _searcher(group):
    names = ["doc_id", "item_id", "start", "end", "edits"]
    types = [pa.int64()] * 4 + [pa.int32()]

    def run(batches):
        index = ItemIndex(group)
        for batch in batches:
            rows = [(doc.as_py(), index.ids[i], a, b, edits) for doc, text in zip(batch.column(0), batch.column(1))
                    for i, a, b, edits in index.find(plain(text.as_py()))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item; all columns stay as they are."""
    for group in item_groups(items, "item_id", "text"):
        def clean(batches, group=group):
            index = ItemIndex(group)
            for batch in batches:
                texts = batch.column(batch.schema.names.index("text")).cast(pa.binary())
                yield batch.filter(pa.array([next(index.find(plain(t.as_py())), None) is None for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
