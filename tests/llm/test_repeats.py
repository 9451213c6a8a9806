"""Repeated passages against a brute-force version, on texts made up for the tests."""

import random

import pytest

from tutorlake.llm import repeats


def _expected(rows):
    """(doc_id, kept, removed) by looking every string of 50 bytes up in all texts."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        if i is not None:
            for at in range(len(t) - 49):
                s = t[at : at + 50]
                first[s] = min(first.get(s, i), i)
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for at in range(len(t) - 49) if i is not None else ():
            if first[t[at : at + 50]] < i:
                gone[at : at + 50] = [True] * 50
        edges = [at for at in range(len(t) + 1) if (at > 0 and gone[at - 1]) != (at < len(t) and gone[at])]
        out.append((i, bytes(b for b, g in zip(t, gone) if not g), tuple(zip(edges[::2], edges[1::2]))))
    return sorted(out, key=repr)


def _texts():
    rng = random.Random(7)
    words = ["learn", "größe", "course", "a", "paper", "of", "été", "question", "point", "to"]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(12)]
    texts = [" ".join(rng.choice([rng.choice(passages), " ".join(rng.choices(words, k=9))]) for _ in range(rng.randrange(1, 7))) for _ in range(80)]
    edge = "0123456789" * 5
    texts += [None, "", "x" * 49, "x" * 50, "x" * 300, "y" + "x" * 50 + "y", edge, edge[1:] + "z", "-" + edge, edge + edge[:20], texts[0], texts[0], texts[1][3:-3]]
    rows = [(i * 3 - 40, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(None, texts[0]), (5, texts[2]), (5, texts[3]), (5, texts[3])]


@pytest.mark.parametrize("hot, piece", [(50_000, 1 << 20), (10, 900)])
def test_repeats_match_brute_force(spark, monkeypatch, hot, piece):
    monkeypatch.setattr(repeats, "HOT", hot)
    monkeypatch.setattr(repeats, "_PIECE", piece)
    rows = _texts()
    df = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id long, text string, first string, row int")
    got = sorted(((r.doc_id, bytes(r.kept), tuple((s.start, s.end) for s in r.removed)) for r in repeats.remove_repeats(df).collect()), key=repr)
    assert got == _expected(rows)
    assert repeats.remove_repeats(df.limit(0)).count() == 0
