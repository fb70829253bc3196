"""Token encoding, token files and packing against plain versions."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from genehood.llm import packing, token_files
from genehood.llm.tokens import Encoder, tokenizer_json

TEXTS = ["a   b\t c  \n\n d's  ", "  ", "", None, "é éx \x1c!\x1c a\x85 b", "x　 　 c İ ΑΣ.",
         "x <|endoftext|> y<|startoftext|>", "\n", "The cat sat. The cat sat.", "word " * 3000, "ab" * 5000]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return tokenizer_json(request.param)


def plain_ids(tokenizer: str, text: str | None) -> list[int]:
    return Encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer_text_by_text(tokenizer):
    encoder = Encoder(tokenizer)
    for _ in range(2):  # with words unknown, then known
        ids, at = encoder(pa.array(TEXTS))
        for i, text in enumerate(TEXTS):
            assert ids[at[i]:at[i + 1]].tolist() == plain_ids(tokenizer, text)


@pytest.mark.parametrize("top", [2, 256, 50_000, 2**32 - 1])
def test_codes_give_back_all_ids_and_any_single_one(top):
    ids = np.random.default_rng(top).integers(0, top, 300, endpoint=True).astype(np.uint32)
    codes = token_files.encode_ids(ids)
    assert token_files.decode_ids(codes).tolist() == ids.tolist()
    assert [token_files.token_at(codes, i) for i in range(len(ids))] == ids.tolist()


def test_token_files_keep_order_and_every_row(spark, workdir, tokenizer):
    rows = [(i * 7 % 11, text, "x") for i, text in enumerate(TEXTS)] + [(3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    token_files.write_token_files(docs, workdir + "/tokens", tokenizer)
    got = sorted(map(tuple, token_files.read_token_files(spark, workdir + "/tokens").collect()))
    ids = {}
    for doc_id, text, _ in rows:
        ids.setdefault(doc_id, []).append(np.array([*plain_ids(tokenizer, text), 2], "<u4"))
    assert sorted((d, len(x), zlib.crc32(x.tobytes())) for d, xs in ids.items() for x in xs) == sorted(
        (d, n, crc) for d, _, n, crc in got)
    before = 0
    for _, start, n, _ in sorted(got, key=lambda r: r[1]):
        assert start == before
        before += n
    assert [r[0] for r in sorted(got, key=lambda r: r[1])] == sorted(r[0] for r in got)


def test_token_files_of_an_empty_table(spark, workdir, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, workdir + "/tokens", tokenizer)
    assert token_files.read_token_files(spark, workdir + "/tokens").count() == 0


def test_shortest_piece_gives_way_to_two_that_fit_better():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = [1, 1, 2]  # greedy 6 + 3 leaves a gap of 1; 2 + 2 instead of 3 fills it
    assert next(packing.best_two_fit(counts, 10)) == (1, {6: 1, 2: 2})


def test_patterns_use_every_piece_once_and_few_sequences():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 20_000), minlength=1025)
    used, sequences = np.zeros_like(counts), 0
    for times, own in packing.best_two_fit(counts, 1024):
        assert sum(length * n for length, n in own.items()) <= 1024
        sequences += times
        for length, n in own.items():
            used[length] += n * times
    assert (used == counts).all()
    assert sequences <= 1.01 * (counts @ np.arange(1025)) / 1024


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    rows = [(i, text, 1) for i, text in enumerate(TEXTS * 3)] + [(0, TEXTS[0], 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    out = packing.pack_documents(docs, tokenizer, 64, keep_ids=True).collect()
    by_sequence, by_doc = {}, {}
    for r in out:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_doc.setdefault((r.doc_id, r.start, r.piece), []).append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    for doc_id, text, _ in rows[1:len(TEXTS) * 3]:
        own = sorted((r for r in out if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*plain_ids(tokenizer, text), 2]
        assert len(own) == -(-len(ids) // 64)
    assert len(by_doc[0, 0, 0]) == 2  # the repeated row is packed as well


def test_packing_an_empty_table(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_token_ids_are_packed_without_a_shuffle(spark, tokenizer):
    docs = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)]) for i in range(200)], "doc_id long, text string").repartition(7)
    packed = packing.pack_documents(docs, tokenizer, 64, keep_ids=True)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line or "Window" in line and "ids#" in line]
    places = packed.select("sequence_id", "offset").collect()
    assert len(set(places)) == len(places) >= 200
