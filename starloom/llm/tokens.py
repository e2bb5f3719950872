"""Token ids of whole texts, with each distinct piece encoded once per worker.

Both tokenizer files used here split a text before a single space, whatever
stands around it. Texts are cut there, each distinct piece is encoded once and kept,
and the ids are put together again. The result equals encoding the whole text. Texts with longer white space are cut at single spaces between
other characters only.

New pieces are cut once more, where a letter or digit meets punctuation or a line ends: words
are often new only by what follows them. No token reaches over these places either.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, compress, count

import numpy as np
from tokenizers import Tokenizer

from starloom.llm.words import offsets

_LONG_SPACE = re.compile(r" \s")
_CUT = re.compile(r"(?<=\S)(?= \S)")
# Neither apostrophes, which can begin a token's own pattern, nor bars, which occur inside special tokens.
_INNER_CUT = re.compile(r"(?<=[^\W_])(?=[\n!-&(-/:-@])|(?<=\S\n)(?=\S)")
_BARE = "\ud800"  # marks pieces without a space before them; no valid text holds it
MOST_PIECES = 700_000  # kept in a worker; then the half used least is forgotten
_AT_ONCE = 4000  # parts given to the tokenizer in one call, whose results are far larger than their ids

_OF_WORKER: dict[tuple[int, int], "PieceEncoder"] = {}


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Codes(dict):
    """Code of each piece; lists the pieces that got one since ``fresh`` was emptied."""

    fresh: list[str]

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        self.fresh.append(piece)
        return code


class _KnownPieces:
    """Ids of the pieces seen so far; ``encode`` gives those of new ones, end to end, and their numbers."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int):
        self._encode, self._most = encode, most
        self._codes = _Codes()
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._sizes, self._uses = (np.zeros(0, np.int64) for _ in range(3))

    def _thin_out(self):
        """Forget the half of the pieces that was used least, so that frequent ones are not encoded anew."""
        kept = self._uses > np.partition(self._uses, len(self._uses) // 2)[len(self._uses) // 2]
        self._codes = _Codes(zip(compress(self._codes, kept), count()))
        self._ids = self._ids[np.repeat(kept, self._sizes)]
        self._sizes, self._uses = self._sizes[kept], self._uses[kept] // 2
        self._starts = offsets(self._sizes)[:-1]

    def look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._codes) > self._most:
            self._thin_out()
        self._codes.fresh = []
        found = np.fromiter(map(self._codes.__getitem__, pieces), np.int64, len(pieces))
        if self._codes.fresh:
            ids, sizes = self._encode(self._codes.fresh)
            self._starts = np.concatenate([self._starts, len(self._ids) + offsets(sizes)[:-1]])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids])
            self._uses = np.concatenate([self._uses, np.zeros(len(sizes), np.int64)])
        self._uses += np.bincount(found, minlength=len(self._uses))
        sizes = self._sizes[found]
        at = offsets(sizes)
        return self._ids[np.repeat(self._starts[found] - at[:-1], sizes) + np.arange(at[-1])], sizes


@contextmanager
def _no_collection() -> Iterator[None]:
    """Leave the cyclic garbage collector off for a while: it would walk through millions of live pieces again and again."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class PieceEncoder:
    def __init__(self, content: str, most_pieces: int = MOST_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(content)
        self._parts = _KnownPieces(self._encode_parts, most_pieces)
        self._pieces = _KnownPieces(self._encode_pieces, most_pieces)

    @classmethod
    def of_worker(cls, content: str, most_pieces: int = MOST_PIECES) -> "PieceEncoder":
        """The encoder that this Python worker keeps from task to task."""
        key = zlib.crc32(content.encode()), most_pieces
        if key not in _OF_WORKER:
            _OF_WORKER[key] = cls(content, most_pieces)
        return _OF_WORKER[key]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids by the tokenizer. A part without a space before it begins with ``_BARE``."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(parts), _AT_ONCE):
            new = [e.ids for e in self._tokenizer.encode_batch_fast(
                [p[1:] if p[:1] == _BARE else " " + p for p in parts[at:at + _AT_ONCE]], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, new), np.int64, len(new)))
            ids.append(np.fromiter(chain.from_iterable(new), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [], []
        for piece in pieces:
            first, *others = _INNER_CUT.split(piece)
            parts.append(first)
            parts += [_BARE + p for p in others]
            counts.append(len(others) + 1)
        return _joined(*self._parts.look_up(parts), counts)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, end to end, and the number of ids of each text."""
        pieces, counts = [], []
        for text in texts:
            if not text:
                counts.append(0)
                continue
            if _LONG_SPACE.search(text) or text[-1] == " ":
                own = [p[1:] if i else p for i, p in enumerate(_CUT.split(text))]
            else:
                own = text.split(" ")
            own[0] = _BARE + own[0]
            counts.append(len(own))
            pieces += own
        return _joined(*self._pieces.look_up(pieces), counts)


def _joined(ids: np.ndarray, sizes: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with the sizes of runs of ``counts`` pieces."""
    return ids, np.diff(offsets(sizes)[offsets(np.array(counts, np.int64))])


def encode_documents(encoder: PieceEncoder, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts with ``end`` after each, and the bounds of each text in them."""
    with _no_collection():
        ids, sizes = encoder.encode(texts)
    bounds = offsets(sizes + 1)
    out = np.full(bounds[-1], end, np.uint32)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = ids
    return out, bounds
