"""Phrase mining against counting every phrase in plain Python, on invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starloom.llm.collocations import collocations

SCHEMA = "lang string, text string, u long, a long, score string"


def all_phrases(rows, most, least, percent):
    texts = defaultdict(list)
    for lang, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        texts[lang or "und"] += [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", low)]
    out = []
    for lang, pieces in texts.items():
        f = Counter(tuple(p[i:i + k]) for p in pieces for k in (1, 2, 3) for i in range(len(p) - k + 1))
        n = sum(c for words, c in f.items() if len(words) == 1)
        candidates = {w: a for w, a in f.items() if len(w) > 1 and a >= least}
        longest = Counter()
        for w, a in candidates.items():
            if len(w) == 3:
                for part in (w[:2], w[1:]):
                    longest[part] = max(longest[part], a)
        found = []
        for w, a in candidates.items():
            if len(w) == 2 and longest[w] and 100 * longest[w] >= percent * a:
                continue
            score, _, left, right = min((10**6 * a * a // (f[w[:k]] * f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
            found.append((-score, -a, " ".join(w).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, weights=[1 / (r + 1) for r in range(60)], k=rng.choice([0, 1, 2, 40, 90]))
        for at in range(len(words)):
            if rng.random() < 0.08:
                words[at] = rng.choice(["New York City", "new\tyork", "x x x x", "end. Start", "a,b", "\x0b", "ice  cream", "\x1c", "漢字 é"])
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(words)))
    return rows + [("en", None), ("en", ""), (None, " \t"), ("xx", "lone words"), rows[0], rows[0]]


@pytest.mark.parametrize("most,least,percent", [(2000, 3, 50), (5, 3, 50), (12, 2, 90)])
def test_phrases_equal_counting_all(spark, most, least, percent):
    rows = made_up(most)
    # Columns named like those used inside are ignored.
    docs = spark.createDataFrame([(lang, text, 1, 2, "clash") for lang, text in rows], SCHEMA).repartition(3)
    found = sorted(map(tuple, collocations(docs, most, least, percent).collect()))
    assert found == all_phrases(rows, most, least, percent) and len(found) > most / 100


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_that_are_language_names(spark):
    """German "es" and Spanish "de" are words apart, and so is each language's own name. The texts are made up."""
    rows = [("de", "es ist de es war de haus es ist")] * 6 + [("es", "de la es casa de la es de un")] * 9 + [("en", "en en de la en es ist")] * 5
    found = sorted(map(tuple, collocations(spark.createDataFrame(rows, "lang string, text string"), 2000, 3, 50).collect()))
    assert found == all_phrases(rows, 2000, 3, 50)
