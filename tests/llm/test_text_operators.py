"""Operators on texts against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tutorlake.llm import bpe, exact_dedup, jaccard_join, line_dedup, mixing, pii, secret_scan, toxicity
from tutorlake.llm.spans import find_spans
from tutorlake.llm.tables import SMALL_BATCHES, keep

WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()
LONG = " ".join(f"{a}{b}" for a in WORDS for b in WORDS)
ODD = [None, "", " \n\t", "One two", "one TWO", LONG, LONG + " more", LONG.upper(), LONG[:900], "é É ß \u2028 x", "x" * 60_000, "a b " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 4 else f"s{i % 3}", 7) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for i, text in enumerate(ODD):
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(i)
    for r in exact_dedup.mark_exact_duplicates(docs).collect():
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same)) and r.doc_id in same
    assert exact_dedup.mark_exact_duplicates(none).count() == 0


def test_rows_that_repeat_an_id_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sum(r.kept for r in exact_dedup.mark_exact_duplicates(docs).collect()) == 2


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(spark, docs, none):
    texts = ODD + [" ".join(f"{w}{k}" for w in WORDS * 4) + f" end{j}" for k in range(6) for j in range(5)]
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(rows).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert jaccard_join.similar_documents(none).count() == 0


def test_repeated_lines_keep_the_first(spark, none):
    line = "a line that is long enough to count as a copy of another one, and then some more words"
    rows = [(1, f"{line}\nshort"), (2, f"short\n{line}\n{line}!\nmy own words stay where they are, all of them"), (3, None), (4, ""), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("my own words stay where they are, all of them", 3), 3: (None, 0), 4: ("", 0), None: (line, 0)}
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_short_lines_repeat_but_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "ok\n\n \nAll rights reserved."), (2, "ok\n\n \nmine\nAll rights reserved.")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: ("ok\n\n \nAll rights reserved.", 0), 2: ("\n \nmine", 2)}


def test_short_lines_that_differ_in_case_are_copies(spark):
    rows = ["Share it", "a line of more than nine bytes", "SHARE IT", "ok", "no", "OK", "Share me", "é", "É", "another longer line, unlike the first"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id for r in line_dedup.remove_repeated_lines(docs).where("n_removed > 0").collect()}
    assert got == {2, 5, 8}


def _letters(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))


def test_lines_with_one_letter_changed_are_near_copies(spark):
    draw, rows = random.Random(5), []
    for length in (29, 35, 45, 60, 75, 88, 120, 300):
        for _ in range(25):  # made-up lines, each with a copy that has another letter in its middle
            line = _letters(draw, length)
            rows += [line, f"{line[:length // 2]}#{line[length // 2 + 1:]}"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    removed = Counter(len(rows[r.doc_id]) for r in line_dedup.remove_repeated_lines(docs).where("n_removed = 1").collect())
    assert len(removed) == 8 and min(removed.values()) >= 23 and max(removed.values()) == 25


def test_band_keys_are_shuffled_packed():
    draw = random.Random(8)
    lines = [_letters(draw, draw.choice([4, 30, 70, 200])) for _ in range(400)]  # made-up lines, each with a longer copy
    lines += [f"{line}." for line in lines]
    batch = pa.record_batch({"hash": pa.array(range(len(lines))), "line": lines})
    (dealt,) = line_dedup._dealt_bands([batch], 5)
    keys = [pair for found in line_dedup._band_keys(np.arange(len(lines)), batch["line"])
            for pair in zip(*(x.tolist() for x in found), strict=True)]
    assert dealt["slice"].to_pylist() == [0, 1, 2, 3, 4]
    assert sum(len(x) for name in ("keys", "hashes") for x in dealt[name].to_pylist()) == 12 * len(keys)
    buckets = {}
    for key, line in keys:
        buckets.setdefault(key, set()).add(line)
    found = {(r["hash"], r["first"]) for i in range(5) for r in line_dedup._shared_buckets(pa.table(dealt.slice(i, 1))).to_pylist()}
    assert found == {(line, min(b)) for b in buckets.values() for line in b if line != min(b)}
    assert len(found) >= 300


@pytest.mark.parametrize("most", [0, line_dedup.SENT_WHOLE])
def test_texts_stay_in_place_while_few_lines_are_removed(spark, monkeypatch, most):
    monkeypatch.setattr(line_dedup, "SENT_WHOLE", most)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, f"the same line\nline number {i * 7919}") for i in range(9)], "doc_id long, text string")
        result = line_dedup.remove_repeated_lines(docs)
        joined = "SortMergeJoin" in result._jdf.queryExecution().sparkPlan().toString()
        assert joined == (most == 0)
        assert {r.doc_id for r in result.where("text not like 'the same line%'").collect()} == set(range(1, 9))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_lines_are_compared_by_their_runs():
    lines = ["a", "A", "ab", "abc", "ABCD", "abcde", "the same words in a row", "The same words in a row!", "other words", "É à la", "é À LA"]
    pairs = [(a, b) for a in lines for b in lines]
    sets = {x: line_dedup._runs(x) for x in lines}
    near = [100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for a, b in pairs]
    assert line_dedup._are_similar(*map(list, zip(*pairs, strict=True))).tolist() == near
    a, b = line_dedup._compare(lines, np.arange(len(lines)))
    assert {(lines[i], lines[j]) for i, j in zip(a, b, strict=True)} == {
        (x, y) for (x, y), same in zip(pairs, near, strict=True) if same and lines.index(x) < lines.index(y)}


def test_near_copies_are_found_among_many_lines_of_one_template(spark):
    draw, start = random.Random(6), _letters(random.Random(7), 100)
    tails = [_letters(draw, 25) for _ in range(1500)]  # made-up lines, about 65 % alike
    near = [f"{tail[:12]}#{tail[13]}#{tail[15:]}" for tail in tails[:150]]
    docs = spark.createDataFrame(list(enumerate(start + x for x in tails + near)), "doc_id long, text string")
    removed = {r.doc_id for r in line_dedup.remove_repeated_lines(docs).where("n_removed = 1").collect()}
    assert removed == set(range(1500, 1650))


def test_mix_meets_each_target(docs, none):
    rows = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len((ODD[r.doc_id] or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in rows)) < 1e-3
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(none).count() == 0


def test_mixed_documents_stay_whole(spark):
    rows = [(i, f"{LONG} {i}", f"s{i % 2}", len(f"{LONG} {i}")) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert mixed and {tuple(r) for r in mixed} <= set(rows)


def test_tokens_match_the_tokenizers_library(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    for r in bpe.encode_documents(docs, bpe.vocabulary_path()).collect():
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(none, bpe.vocabulary_path()).count() == 0


def test_personal_data_offsets(spark, none):
    # Made-up addresses and numbers; the card numbers only satisfy the checksum.
    text = "😀 a@b.c_d@e.f.g 1.2.3.4.5.6.7.8 300.1.1.1; 4111 1111 1111 1111; +1 (017) 555-7713; a" + "@b" + ".c" * 20_000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: [text[s.start : s.end] for s in r.spans if s.strict] for r in pii.find_personal_data(docs).collect()}
    assert got == {1: ["a@b.c", "_d@e.f.g", "a@b" + ".c" * 20_000, "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (017) 555-7713"], 2: [], 3: []}
    assert pii.find_personal_data(none).count() == 0


def test_personal_data_at_the_edges_of_words_and_numbers(spark):
    # Made-up people, addresses and numbers.
    texts = ["ann(at]made.up.com", "x ann [at) made(dot)com", "ann at made.com", "123-45-6789", "0123-45-6789 1-123-45-6789", "(212) 555-0199",
             "+1 212.555.0199 1-212-555-0199", "-212-555-0199 .212 555 0199", "Mr. Pym xMr. Pym _Dr. Pym éProf. Pym", "91.2.3.4 x1.2.3.4", "", None]
    docs = spark.createDataFrame([(1, text) for text in texts] + [(None, "Dr. Who")], "doc_id long, text string")
    found = find_spans(docs, pii.PATTERNS, "edges", pii.NEEDED).where("size(found) > 0").select(F.explode("found").alias("m"))
    got = {(pii.KINDS[r.m.kind], r.m.match) for r in found.collect() if pii.KINDS[r.m.kind] not in ("card", "phone")}
    assert got == {("spelt_email", "ann(at]made.up"), ("spelt_email", "ann [at) made(dot)com"), ("national_id", "123-45-6789"),
                   ("local_phone", "(212) 555-0199"), ("local_phone", "+1 212.555.0199"), ("local_phone", "1-212-555-0199"),
                   ("name", "Mr. Pym"), ("name", "Dr. Who"), ("ip", "91.2.3.4"), ("ip", "1.2.3.4")}


def test_texts_without_a_needed_piece_are_not_searched(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "ab@"), (3, "ab+"), (4, None), (5, "@")], "doc_id long, text string")
    found = find_spans(docs, {"a": "a", "b": "b"}, "needed", {"a": ("@", "+")})
    assert {r.doc_id: [m.match for m in r.found] for r in found.collect()} == {1: ["b"], 2: ["a", "b"], 3: ["a", "b"], 4: [], 5: []}


def test_weak_credential_parts_need_each_other(spark, none):
    # Made-up credentials.
    alone, login, key = "see https://db.example.com:5432 now", "user: alice", "Zx9aB3dE5fG7hJ9kL1mN3pQ"
    rows = [(1, f"{login} {key} {alone}"), (2, alone), (3, login), (4, key), (5, f"{login}{' x' * 900} {key}"), (6, "token: token: abcdefghijk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: len(r.spans) for r in secret_scan.find_secrets(docs).collect()}
    assert got == {1: 3, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}
    assert secret_scan.find_secrets(none).count() == 0


def test_long_keys_count_beside_a_login(spark):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "user: alice " + "Zx9aB3dE" * 19)], "doc_id long, text string")
    assert [(s.start, s.end) for s in secret_scan.find_secrets(docs).first().spans] == [(0, 11), (12, 164)]


def test_weak_parts_are_reported_whole_whatever_their_length(spark):
    # Made-up credentials: a login of 90 characters, a key whose only digit comes late, and a long address.
    login, key, address = "user:   " + "k" * 90, "abCdefGhij" * 9 + "7", "https://" + "db." * 100 + "example.com"
    text = f"{login} {key} {address}"
    docs = spark.createDataFrame([(1, text), (2, f"{login} {key[:-1]}")], "doc_id long, text string")
    got = {r.doc_id: [text[s.start : s.end] for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {1: [login, key, address], 2: []}


def test_long_names_and_mailboxes_are_proposed_whole(spark):
    # Made-up people.
    mailbox, name = f"{'made.up.' * 9}name [at] {'example' * 8} [dot] museumofmodernart", f"Dr. A{'b' * 60} C{'d' * 45}"
    text = spark.createDataFrame([(f"to {mailbox}, by {name}.",)], "text string")
    found = text.select(*[F.regexp_extract("text", pii.LOOSE[k], 0).alias(k) for k in ("spelt_email", "name")]).first()
    assert tuple(found) == (mailbox, name)


def test_parts_meet_when_one_is_long(spark):
    # A made-up credential: its login ends 370 characters before its key.
    text = "x " * 195 + "user: " + "k" * 54 + " x" * 184 + "  " + "Zx9aB3dE5fG7hJ9kL1mN3pQ"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [s.start for s in secret_scan.find_secrets(docs).first().spans] == [390, 820]


def test_toxicity_on_held_out_rows(spark, none):
    # Made-up texts; "glorp" stands for an insult that only the labels tell of.
    rows = [(i, f"{'you glorpish idiot' if i % 3 == 0 else 'a kind word'} {WORDS[i % 15]} {WORDS[i % 7]}", int(i % 3 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    held = [r for r in scored.collect() if r.held_out]
    assert held and all(r.predicted == int(r.doc_id % 3 == 0) and 0 <= r.score <= 1 for r in held)
    unlabelled = toxicity.score_toxicity(none.select("doc_id", "text"), labelled.select("doc_id", "toxic").limit(0))
    assert unlabelled.count() == 0


def test_a_kept_table_can_hand_rows_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), F.lit(10_000)).alias("text"))
    rows = [r.n for r in keep(texts.mapInArrow(sizes, "n long"), "batch-sizes", 1 << 20).collect()]
    assert sum(rows) == 2000 and max(rows) <= 200
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_toxic_documents_are_scored_in_small_batches(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(corpus_pipeline, "keep", lambda df, name, batch_bytes=None: asked.append(batch_bytes) or df)
    monkeypatch.setattr(corpus_pipeline, "read", lambda *_: spark.createDataFrame([], "doc_id long, toxic int"))
    docs = spark.createDataFrame([(1, "a plain text")], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, "").count() == 1
    assert asked == [SMALL_BATCHES]
