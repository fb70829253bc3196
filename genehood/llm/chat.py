"""Rebuilding conversations from chat event logs and rendering them for training.

A log row is one event of one message:

- ``open``: the message begins, with its ``role`` and maybe some text;
- ``delta``: streamed text to append;
- ``edit``: the whole text is replaced;
- ``regenerate``: the message and all after it are void; its new text follows.

Only DataFrame functions are used. Logs are folded message by message, so a long
conversation is put together from finished messages only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Every ``<|`` of a text made ``<\\|``; where backslashes stand between, one is added."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log leaves: ``conv_id``, ``message``, ``role``, ``text``.

    ``events``: ``conv_id``, ``seq`` (the order within a conversation), ``message``
    (its number), ``event``, ``role``, ``text``. A null text adds nothing; a message
    without role has an empty one. Events repeated with the same ``seq`` count once.
    """
    # seen from the end of the log, the earliest message that a later event voids
    later = W.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(W.unboundedPreceding, -1)
    redone = F.min(F.when(F.col("event") == "regenerate", F.col("message"))).over(later)
    live = (events.dropDuplicates(["conv_id", "seq"]).withColumn("_redone", redone)
                  .filter(F.col("_redone").isNull() | (F.col("message") < F.col("_redone"))))
    log = F.array_sort(F.collect_list(F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))))
    folded = live.groupBy("conv_id", "message").agg(
        log.alias("_log"), F.max("role").alias("role"),
        F.max(F.when(F.col("event").isin("edit", "regenerate"), F.col("seq"))).alias("_from"))
    kept = F.filter("_log", lambda e: F.col("_from").isNull() | (e["seq"] >= F.col("_from")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, whose texts in order are the
    formatted conversation; ``loss`` marks those to learn, the texts of the assistant."""
    body = F.array(
        F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    turns = F.array_sort(F.collect_list(F.struct("message", body.alias("body"))))
    return messages.groupBy("conv_id").agg(turns.alias("_turns")).select(
        "conv_id", F.flatten(F.transform("_turns", lambda t: t["body"])).alias("segments"))


def read_back(rendered: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text) parsed from the formatted text, ``loss_text``
    under the loss mask, unescaped, and ``formatted``."""
    text = rendered.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    parts = F.filter(F.split("formatted", r"<\|end\|>"), lambda t: t != "")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return text.select(
        "conv_id", "formatted", F.array_join(loss, "").alias("loss_text"),
        F.transform(parts, lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"))).alias("turns"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Formats every conversation of a log and returns digests of what is read back."""
    read = read_back(render(final_messages(events)))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
