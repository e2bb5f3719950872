"""Spelling variants against comparing all words with each other, on invented words."""

import random
import re
import zlib
from collections import Counter

from starloom.llm.spellings import spelling_forms, typed_words


def typed(rows, shortest, least):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "") if doc is not None else ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def compared(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return out


def test_forms_equal_comparing_all_words(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 5, 9, 20, 41, 90]) for _ in range(700)}
    counts |= {"a" * k: 2 ** k for k in range(1, 12)} | {"漢字": 4, "漢": 9}
    words = spark.createDataFrame([(w, n, 0, 1) for w, n in counts.items()], "word string, n long, place long, nodes int").repartition(5)
    found = spelling_forms(words).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == compared(counts)


def test_typed_words_equal_plain_counts(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéÀ×", k=rng.randint(1, 9))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 20, 200])))) for i in range(200)]
    rows += [(-5, "It's O'Neil_x 12abĀcd \U0001F600word"), (7, None), (8, ""), (None, "left out words"), (9, "Z" * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(3)
    for shortest, least in ((1, 1), (5, 3)):
        found = typed_words(docs, shortest, least).collect()
        assert len(found) == len(set(found)) and dict(map(tuple, found)) == typed(rows, shortest, least)


def test_no_words(spark):
    assert spelling_forms(typed_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
