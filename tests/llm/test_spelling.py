"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random
import string
from collections import Counter

import pytest

from tutorlake.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(occurrences):
    count = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in count if _near(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 10 * count[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


def _words():
    """Typing errors made up for the test: of every kind, in chains, and in words that share most letters."""
    rng = random.Random(3)
    words = []
    for base in ["education", "straßenbau", "mississippi", "aaaaaaaa", "x" * 300]:
        for weight in (300, 20, 2):
            words += [base] * weight
            i = rng.randrange(len(base))
            base = rng.choice([base[:i] + base[i + 1 :], base[:i] + "q" + base[i:], base[:i] + "z" + base[i + 1 :]])
    for i in range(7):
        for letter in string.ascii_lowercase:
            words += ["similar"[:i] + letter + "similar"[i + 1 :]] * 2
    return words + [rng.choice("ab") * 4 + "".join(rng.choices("abc", k=4)) for _ in range(400)] + ["shorty", "", None, "onlyonce"] * 3 + ["single1"]


@pytest.mark.parametrize("letters", [60, 24_000])
def test_spellings_match_all_pairs(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "LETTERS", letters)
    words = _words()
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    got = spelling.group_spellings(df)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(words)
    assert spelling.group_spellings(df.limit(0)).count() == 0


def test_occurrences_are_whole_runs(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLANCER, abcdefg1hijklmnop-QRSTUVW"), (2, None), (3, ""), (4, "Z" * 50_000)], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.word_occurrences(docs).collect()]
    assert got == [(1, "Élancer"), (1, "abcdefg"), (1, "hijklmnop"), (1, "qrstuvw"), (4, "z" * 50_000)]
