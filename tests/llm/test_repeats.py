"""Removal of repeated passages against a set of all windows, on invented texts."""

import random
import re

import pytest

from starloom.llm import repeats
from starloom.llm.repeats import SuffixAutomaton, repeated_spans, without_repeats


def by_windows(rows, window):
    seen, out = set(), []
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            own = tuple(words[at:at + window])
            if own in seen:
                gone.update(range(at, at + window))
            seen.add(own)
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up():
    rng = random.Random(5)
    prose = lambda n, k=300: " ".join(f"w{rng.randrange(k)}" for _ in range(n))
    license_line, passage, base = prose(9), prose(70), prose(200).split()
    texts = [prose(rng.choice([0, 5, 19, 20, 60, 300])) for _ in range(60)]
    texts += [f"{prose(30)} {license_line}\n{prose(30)}" for _ in range(40)] + [f"{prose(15)} {passage} {prose(9)}" for _ in range(6)]
    for _ in range(30):
        own = list(base)
        own[rng.randrange(200)] = "changed"
        texts.append(" ".join(own))
    texts += [texts[5], texts[5], texts[5].replace(" ", "\n\t"), "same words here " * 40, "a " * 100, "a " * 300, "", " \n", "A " * 25,
              prose(3000, 3), prose(9000)]
    rng.shuffle(texts)
    return [(i - 20, t) for i, t in enumerate(texts)] + [(1000, None)]


@pytest.mark.parametrize("window,many", [(20, 256), (20, 3), (3, 20)])
def test_repeats_equal_a_set_of_windows(spark, monkeypatch, window, many):
    monkeypatch.setattr(repeats, "_MANY", many)
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, spans string, part int").repartition(5)
    assert sorted(map(tuple, without_repeats(docs, window).collect())) == by_windows(rows, window)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    schema = "doc_id long, text string"
    found = without_repeats(spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 30)]
    assert without_repeats(spark.createDataFrame([], schema)).count() == 0


def test_automaton_matches_equal_a_set_of_windows():
    rng = random.Random(1)
    for _ in range(500):
        letters, window, seen, old = rng.choice([2, 3, 5]), rng.choice([2, 3, 7]), SuffixAutomaton(), set()
        for _ in range(rng.randint(1, 6)):
            words, gone = [rng.randrange(letters) for _ in range(rng.randint(0, 40))], set()
            for at in range(len(words) - window + 1):
                own = tuple(words[at:at + window])
                if own in old:
                    gone.update(range(at, at + window))
                old.add(own)
            assert {i for a, b in repeated_spans(words, window, seen) for i in range(a, b)} == gone
