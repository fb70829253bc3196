"""Repeats, near duplicates, benchmark overlap, fingerprints and toxicity on made-up texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

import corpus_pipeline
from genehood.llm import decontamination, fingerprints, near_duplicates, suffix_repeats, toxicity, word_repeats
from genehood.llm.storage import row_key
from genehood.llm.tokens import Encoder, tokenizer_json

SCHEMA = "doc_id long, text string, spans int, row_key string, score string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    shared = [" ".join(pick.choices(words, k=60)) for _ in range(3)]
    out = [None, "", "  ", "one", "a " * 300, shared[0]]
    for i in range(40):
        parts = [" ".join(pick.choices(words, k=pick.randrange(30))) for _ in range(2)]
        out.append(parts[0] + "\n" + pick.choice(shared + [""] * 3)[pick.randrange(80):] + " " + parts[1])
    return out + out[-3:]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).cache()


def repeated(units: list, width: int) -> list[list[bool]]:
    """Brute force: which units lie in a window that starts more than once."""
    seen: dict = {}
    for u in units:
        for i in range(len(u) - width + 1):
            seen[tuple(u[i:i + width])] = seen.get(tuple(u[i:i + width]), 0) + 1
    out = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - width + 1):
            if seen[tuple(u[i:i + width])] > 1:
                gone[i:i + width] = [True] * width
        out.append(gone)
    return out


def test_repeated_words_equal_brute_force(docs, texts):
    gone = repeated([(t or "").split() for t in [*texts, texts[-1]]], 35)
    got = {r.doc_id: r.n_removed for r in word_repeats.kept_word_digests(docs).collect()}
    assert got == {i: sum(gone[i]) for i in range(len(texts))}


def test_cut_texts_lose_repeats_only(docs, texts):
    gone = repeated([(t or "").split() for t in [*texts, texts[-1]]], 35)
    out = word_repeats.without_repeats(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        text = texts[r.doc_id]
        if not any(gone[r.doc_id]):
            assert r.text == text
        else:
            assert r.text.split() == [w for w, g in zip(text.split(), gone[r.doc_id]) if not g]


def test_repeated_bytes_equal_brute_force(docs, texts):
    gone = repeated([(t or "").encode() for t in [*texts, texts[-1]]], 200)
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in suffix_repeats.kept_byte_digests(docs).collect()}
    assert got == {i: (sum(gone[i]), sum(b and not a for a, b in pairwise([False, *gone[i]]))) for i in range(len(texts))}


def test_a_line_in_many_surroundings_is_dealt_out_exactly(spark):
    pick = random.Random(7)
    line = "".join(pick.choices("abcdefgh", k=260))
    texts = []
    for i in range(60):  # 190 bytes repeat nothing by themselves, but some neighbours do
        part = line[:190] if i % 3 else line[i // 3:]
        texts.append("".join(pick.choices("xyz", k=150)) + pick.choice(["", "same end " * 2]) + part
                     + pick.choice(["", "one more of the same"]) + "".join(pick.choices("xyz", k=150)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    gone = repeated([t.encode() for t in texts], 200)
    spans = {r.row_key: r.spans for r in suffix_repeats.repeated_byte_spans(docs, crowd=5).collect()}
    for r in docs.select("doc_id", row_key()).collect():
        own = {i for start, end in spans.get(r.row_key, []) for i in range(start, end)}
        assert own == {i for i, g in enumerate(gone[r.doc_id]) if g}
    paths = spark.range(20_000).selectExpr("7L key", "id row_key", "0 start", "1L copies", "binary('x') body")
    sizes = [r["count"] for r in suffix_repeats.dealt(paths, 1000).groupBy("block").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1200


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_repeats.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_near_duplicates(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(5, " ".join(base)), (4, " ".join(base[:95])), (3, " ".join(base[5:]).upper()), (9, " ".join(base[:40])),
            (1, None), (2, " "), (7, "too short"), (8, "Too\tshort"), (5, " ".join(base))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row_key int")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {5: 3, 4: 3, 3: 3, 9: 9, 1: 1, 2: 2, 7: 7, 8: 7}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 7, 9]


def test_unlike_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{x}{i}" for i in range(30)) for x in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4])]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [*zip(texts, [None, None, 7, 7, 8])]


def test_a_repeated_row_is_packed_once_and_whole(spark, workdir):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, len(text)), (1, text, len(text)), (2, "something else", 14), (3, "", 0), (3, "", 0)]
    tables = {"documents": (rows, "doc_id long, text string, n_chars long"), "labels": ([(2, 0)], "doc_id long, toxic int"),
              "benchmark": ([("b", "no such words")], "item_id string, text string")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{workdir}/{name}.parquet")
    encoder = Encoder(tokenizer_json("byte_bpe_50k.json")).tokenizer
    got = sorted((r.doc_id, encoder.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()))
                 for r in corpus_pipeline.run(spark, workdir).collect())
    assert got == [(1, text), (2, "something else"), (3, ""), (3, "")]


def test_parity_bound_keeps_every_alike_pair(spark):
    pick, pairs = np.random.default_rng(5), []
    for size in (1, 2, 10, 300, 5_000):
        for change in (0, 0.05, 0.11, 0.12, 0.5, 1):
            one = pick.integers(0, 1 << 63, size).astype(np.uint64)
            other = one[int(size * change):]
            new = pick.integers(0, 1 << 63, size - len(other)).astype(np.uint64)
            sets = [one, np.concatenate([other, new])]
            union = 2 * size - len(other)
            bits = near_duplicates.parities(np.concatenate(sets), np.array([0, size, 2 * size])).view(np.int64)
            a, b = bits.reshape(2, near_duplicates.PARITY).tolist()
            pairs.append((size, size, a, b, 100 * len(other) >= 80 * union))
    rows = spark.createDataFrame(pairs, "n long, m long, a array<long>, b array<long>, alike boolean")
    found = rows.select("n", "alike", near_duplicates.may_be_alike("n", "m", "a", "b", 80).alias("may")).collect()
    assert all(r.may for r in found if r.alike)
    assert not any(r.may for r in found[5::6] if r.n <= 300)  # nothing in common


def test_benchmark_overlap(spark):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, "x " + item.upper() + " y", 1), (2, "alpha beta gamma", 1), (3, "so: tiny-item!", 1),
                                  (4, None, 1), (4, None, 1)], "doc_id long, text string, items int")
    bench = spark.createDataFrame([("b", item), ("a", "tiny item"), ("n", None), ("o", "...")], "item_id string, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated)
                 for r in decontamination.benchmark_hits(docs, bench).collect())
    assert got == [(1, 13, 11, 1, True), (2, 3, 0, 0, False), (3, 3, 2, 1, True), (4, 0, 0, 0, False), (4, 0, 0, 0, False)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()) == [2, 4, 4]


def test_proximity_allows_words_to_shift():
    words = np.array([5, 1, 9, 2, 3], np.uint64)
    order = np.argsort(words)
    wanted = decontamination.Passages(np.array([[1, 2, 3]], np.uint64), np.array([0]))
    lists = words[order], np.arange(1, 6, dtype=np.uint32), order.astype(np.uint32)
    assert decontamination.find_passages(wanted, *lists)[0].tolist() == []
    assert decontamination.find_passages(wanted, *lists, slack=1)[0].tolist() == [1]


def test_benchmark_hits_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "QUERY_BLOCK_CHARS", 300)  # several blocks
    pick = random.Random(5)
    words = [f"Wé{i}" for i in range(30)]
    items = {f"i{i}": " ".join(pick.choices(words, k=pick.choice([0, 2, 9, 10, 11, 25]))) for i in range(25)}
    rows = [(i, " ".join([*pick.choices(words, k=pick.randrange(12)), items[f"i{pick.randrange(25)}"][pick.randrange(9):],
                          *pick.choices(words, k=pick.randrange(12))])) for i in range(60)]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text in rows:
        own, hit, named = split.findall(text.replace("W", "w")), set(), set()
        for name, item in items.items():
            theirs = split.findall(item.replace("W", "w"))
            width = min(10, len(theirs))
            windows = {tuple(theirs[k:k + width]) for k in range(len(theirs) - width + 1)} if width else set()
            for k in range(len(own) - width + 1):
                if tuple(own[k:k + width]) in windows:
                    hit |= set(range(k, k + width))
                    named.add(name)
        want[i] = (len(own), len(hit), len(named), sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit))
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for slack in (0, 1):
        got = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"), bench, slack=slack)
        assert {r.doc_id: tuple(r)[2:7] for r in got.collect()} == want


def test_passages_with_an_added_word_come_close(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, item), (2, item.replace("six", "or six")), (3, item.replace("six", "now or so six")),
                                  (4, item[4:]), (5, "one")], "doc_id long, text string")
    bench = spark.createDataFrame([("b", item)], "item_id string, text string")
    got = {r.doc_id: (r.contaminated, r.n_near) for r in decontamination.benchmark_hits(docs, bench, slack=1).collect()}
    assert got == {1: (True, 0), 2: (False, 1), 3: (False, 0), 4: (False, 0), 5: (False, 0)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, bench, slack=1).collect()) == [3, 4, 5]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()) == [2, 3, 4, 5]


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_robustness(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[len(texts) - 1].fingerprint == rows[len(texts) - 4].fingerprint  # equal texts
    assert rows[0].n_chars == 0 and rows[20].near_edited > rows[20].near_next


def test_toxicity_learns_terms_and_typos(spark):
    pick = random.Random(1)
    words = [f"word{i}" for i in range(50)]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, " ".join(pick.choices(words, k=30) + ["dreadful", "dreadful"] * toxic), 1.0))
        labels.append((i, int(toxic)))
    rows += [(1000, "you are dreadfull dreadfull dreadfull", 1.0), (1001, None, 1.0), (1002, "", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (None, None), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, marks).collect()}
    assert all(got[i] == toxic for i, toxic in labels) and got[1000] == 1 and got[1001] == got[1002] == 0
    assert toxicity.without_toxic(docs, marks).columns == docs.columns


def test_every_single_typo_matches_its_term():
    # the terms and their misspellings are made up for this test
    lexicon = toxicity.Lexicon({"dreadful$": 4.0, "grim$": 4.0}, np.zeros(0, np.uint64))
    for term in ("dreadful", "grim"):
        for i in range(len(term) + 1):
            typos = {term[:i] + "z" + term[i:], term[:i] + "z" + term[i + 1:], term[:i] + term[i + 1:]} - {term}
            assert all(lexicon.weight(typo, False) == 2 for typo in typos)
            assert not any(lexicon.weight(typo, True) for typo in typos)
    assert not any(lexicon.weight(word, False) for word in ("drxadfxl", "gr", "gxxm", "rgim", "grimmer"))


@pytest.mark.parametrize("job", [word_repeats.kept_word_digests, suffix_repeats.kept_byte_digests,
                                 near_duplicates.near_duplicate_groups, fingerprints.fingerprint_robustness])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_tables_with_a_second_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert decontamination.benchmark_hits(docs, spark.createDataFrame([], "item_id string, text string")).count() == 0
    assert toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
