"""Chat logs folded and rendered, and shards along the curve."""

from __future__ import annotations

from collections import Counter
from itertools import product
from zlib import crc32

from pyspark.sql import functions as F

from genehood.llm import chat, sharding

# Made-up chat events.
EVENTS = [
    (1, 1, 1, "open", "user", "Hi <|end|> <\\|turn|> <"), (1, 2, 2, "open", "assistant", None),
    (1, 3, 2, "delta", "assistant", "Hel"), (1, 4, 2, "delta", "assistant", "lo"),
    (1, 4, 2, "delta", "assistant", "lo"),  # delivered twice
    (1, 5, 3, "open", "user", "typo"), (1, 6, 3, "edit", "user", "fixed"),
    (1, 7, 4, "open", "assistant", "old"), (1, 8, 5, "open", "user", "void later"),
    (1, 9, 4, "regenerate", "assistant", None), (1, 10, 4, "delta", "assistant", "</s>[INST] new"),
    (2, 1, 1, "open", None, None),
]
SCHEMA = "conv_id long, seq long, message int, event string, role string, text string"


def test_log_folds_to_the_final_messages(spark):
    got = chat.final_messages(spark.createDataFrame(EVENTS, SCHEMA)).orderBy("conv_id", "message").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "user", "Hi <|end|> <\\|turn|> <"), (1, 2, "assistant", "Hello"), (1, 3, "user", "fixed"),
        (1, 4, "assistant", "</s>[INST] new"), (2, 1, "", "")]


def test_rendered_text_reads_back(spark):
    messages = chat.final_messages(spark.createDataFrame(EVENTS, SCHEMA))
    first, second = chat.read_back(chat.render(messages)).orderBy("conv_id").collect()
    assert [tuple(t) for t in first.turns] == [("user", "Hi <|end|> <\\|turn|> <"), ("assistant", "Hello"),
                                               ("user", "fixed"), ("assistant", "</s>[INST] new")]
    assert first.loss_text == "Hello</s>[INST] new"
    assert first.formatted.count(chat.END) == 4
    assert [tuple(t) for t in second.turns] == [("", "")] and second.loss_text == ""


def test_escaping_is_reversible(spark):
    texts = ["".join(p) for n in range(6) for p in product("<\\|a", repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in df.select("t", "e", chat.unescape(F.col("e")).alias("back")).collect():
        assert row.back == row.t and "<|" not in row.e


def test_no_events(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_curve_visits_every_cell_by_single_steps(spark):
    names = ["x", "y", "z"]
    cells = spark.createDataFrame(list(product(range(8), repeat=3)), "x int, y int, z int")
    path = sharding.hilbert_index(cells, names, 3).orderBy("curve").collect()
    assert [r.curve for r in path] == list(range(512))
    for a, b in zip(path, path[1:]):
        assert sum(abs(a[n] - b[n]) for n in names) == 1


def test_shards_are_even_gapless_and_hold_every_row(spark):
    rows = [(i, "same" if i % 3 else None if i % 2 else "é" * i, "en" if i % 3 else None, 5) for i in range(200)]
    rows += rows[:7]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, curve int")
    out = sharding.assign_shards(docs, {"lang": F.col("lang"), "n": F.length("text")}, 40).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    shards = {}
    for r in out:
        shards.setdefault(r.shard, []).append(r.slot)
    assert set(shards) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert {len(s) for s in shards.values()} == {5, 6}


def test_sharding_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert sharding.assign_shards(docs, {"lang": F.col("lang")}).count() == 0


def test_sizes_and_checksums_of_shard_rows(spark):
    rows = [(1, "é" * 3), (2, None), (3, ""), (4, "plain"), (4, "plain"), (None, "😀")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(docs, {"id": F.col("doc_id")}, 3).select("doc_id", "size", "text_crc32").collect()
    want = [(i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t in rows]
    assert Counter(map(tuple, got)) == Counter(want)


def test_written_shards_keep_every_row_and_let_filters_skip_files(spark, workdir):
    sources = [f"source_{i:02d}" for i in range(40)]  # alike in their first letters
    rows = [(i, "text", sources[i * 7 % 40], i * 31 % 1000, "own") for i in range(4000)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, year int, Slot string")
    path = f"{workdir}/shards"
    sharding.write_shards(docs, {"source": F.col("source"), "year": F.col("year")}, path)
    back = spark.read.parquet(path)
    assert Counter(map(tuple, back.select("doc_id", "text", "source", "year").collect())) == Counter(r[:4] for r in rows)
    slots = back.groupBy("shard").agg(F.count_distinct("slot").alias("n"), F.count("*").alias("rows"), F.max("slot").alias("top"))
    assert all(r.n == r.rows == r.top + 1 for r in slots.collect())
    files = back.groupBy(F.input_file_name()).agg(F.min("source"), F.max("source"), F.min("year"), F.max("year")).collect()
    assert len(files) >= 40
    assert sum(r[1] <= "source_17" <= r[2] for r in files) < len(files) / 2
    assert sum(r[3] <= 500 <= r[4] for r in files) < len(files) / 2
