"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: words, and stems that take many endings,
that toxic texts use far more often than chance allows. A word of a text matches the
longest-weighted stem it begins with. If there is none, a Levenshtein automaton walks the
trie of whole-word terms to find one within a single edit, unless clean texts use the word.

A match counts by its context: inside quotation marks it speaks about abuse, among other
matches in a short window it is abuse. A logistic model joins these sums to a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import in_arrow, stored
from genehood.llm.text_arrays import ALPHANUMERIC, LOWER_CASE, Words, slices

MOST_LABELLED = 8000  # rows that the model is fitted on; more are left out by a hash of doc_id
MOST_TERMS = 3000
MOST_KNOWN = 200_000
STEMS = range(3, 9)
WINDOW = 10
END = ""  # where a trie node keeps the weight of the word that ends there


def word_terms(word: str) -> list[str]:
    """The stems of a word, and the word itself with its end marked."""
    return [word[:n] for n in STEMS if n <= len(word)] + [word + "$"]


@dataclass
class Lexicon:
    """Term weights, the trie of whole words, and sorted hashes of the words of clean texts."""

    weights: dict[str, float]
    clean: np.ndarray
    trie: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.weights:
            if term.endswith("$") and len(term) > 4:
                node = self.trie
                for letter in term[:-1]:
                    node = node.setdefault(letter, {})
                node[END] = self.weights[term]

    def misspelled(self, word: str) -> float:
        """The largest weight of the whole-word terms at most one edit away."""
        if len(word) < 3:
            return 0.0
        best, node = 0.0, self.trie
        # a state of the automaton: a trie node and the letters still to be read. Without an
        # edit there is one, on the word's own path; after the edit all letters must match
        for i in range(len(word) + 1):
            children = [after for letter, after in node.items() if letter != END]
            states = [(after, word[i:]) for after in children]  # a letter is missing
            if i < len(word):
                states += [(after, word[i + 1:]) for after in [node, *children]]  # one too many, or another one
            for state, rest in states:
                for letter in rest:
                    state = state.get(letter)
                    if state is None:
                        break
                else:
                    best = max(best, state.get(END, 0.0))
            node = node.get(word[i]) if i < len(word) else None
            if node is None:
                break
        return best

    def weight(self, word: str, is_clean: bool) -> float:
        found = max([self.weights.get(term, 0.0) for term in word_terms(word)])
        return found if found or is_clean else self.misspelled(word) / 2


def count_terms(labelled: DataFrame) -> DataFrame:
    """How many toxic and how many clean texts hold each term: ``term``, ``toxic``, ``clean``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            by = Counter(), Counter()
            for text, toxic in zip(_word_lists(batch.column("text")), batch.column("toxic").to_pylist()):
                by[toxic].update({term for word in set(text) for term in word_terms(word)})
            terms = [*(by[0].keys() | by[1].keys())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([by[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                ["term", "toxic", "clean"])

    return labelled.select("text", "toxic").transform(in_arrow, count, "term string, toxic long, clean long").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _word_lists(texts: pa.Array) -> Iterator[list[str]]:
    words = Words(texts, ALPHANUMERIC, LOWER_CASE)
    raw = LOWER_CASE[words.data].tobytes()
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield [raw[s:e].decode() for s, e in zip(words.start[a:b].tolist(), words.end[a:b].tolist())]


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms whose share of toxic texts can't be chance, given how many terms are tried."""
    n = labelled.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in n if r["toxic"] == k) + 1.0 for k in (1, 0))
    share = toxic / (toxic + clean)
    terms = stored(count_terms(labelled), "terms")
    tried = math.log(max(2, terms.filter("toxic + clean > 3").count()))
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = (F.col("toxic") * F.log(own / share)
                + F.when(own < 1, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    found = (terms.filter("toxic > 0").withColumn("evidence", evidence).withColumn("odds", odds)
                  .filter((F.col("evidence") > tried) & (F.col("odds") > 2))
                  .orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).collect())
    used = terms.filter("clean > 0").filter(F.col("term").endswith("$")).select(F.expr("substr(term, 1, length(term) - 1)"))
    words = Words(used.toArrow().column(0))  # of at most MOST_LABELLED texts
    return Lexicon({r["term"]: r["odds"] for r in found}, np.unique(words.hash))


def context_sums(texts: pa.Array, lexicon: Lexicon, known: dict[int, float]) -> np.ndarray:
    """For each text: weights of matches outside and inside quotation marks, of the worst
    window, and the share of matching words."""
    words = Words(texts, ALPHANUMERIC, LOWER_CASE)
    different, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    raw = LOWER_CASE[words.data].tobytes()
    weights = np.zeros(len(different))
    clean = np.isin(different, lexicon.clean, assume_unique=True)
    for i, key in enumerate(different.tolist()):
        weight = known.get(key)
        if weight is None:
            at = first[i]
            weight = known[key] = lexicon.weight(raw[words.start[at]:words.end[at]].decode(), clean[i]) or 0.0
        weights[i] = weight
    own = weights[which] if len(which) else np.zeros(0)
    marks = np.concatenate([[0], np.cumsum(words.data == 0x22)])
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    before = marks[words.start] - marks[words.at[text]]
    after = marks[words.at[text + 1]] - marks[words.start]
    quoted = (before % 2 == 1) & (after > 0)
    spoken = np.where(quoted, 0.0, own)
    sums = np.concatenate([[0.0], np.cumsum(spoken)])
    place = np.arange(len(own))
    window = sums[np.minimum(place + WINDOW, words.first[text + 1])] - sums[place]
    out = np.zeros((len(words.first) - 1, 4))
    np.add.at(out[:, 0], text, spoken)
    np.add.at(out[:, 1], text, own - spoken)
    np.maximum.at(out[:, 2], text, window)
    np.add.at(out[:, 3], text, own > 0)
    out[:, 3] /= np.maximum(words.counts(), 1)
    out[:, :3] = np.log1p(out[:, :3])
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


@dataclass
class Scorer:
    """Scores the ``text`` column of Arrow batches."""

    lexicon: Lexicon
    model: np.ndarray

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        known: dict[int, float] = {}
        for batch in slices(batches, "text"):
            if len(known) > MOST_KNOWN:
                known.clear()
            sums = context_sums(batch.column("text"), self.lexicon, known)
            yield batch, 1 / (1 + np.exp(-np.clip(sums @ self.model[:4] + self.model[4], -30, 30)))


def held_out(folds: int) -> Column:
    """Whether a row is kept from learning: by a checksum of its ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, folds: int = 5) -> Scorer:
    """A scorer fitted on the labelled documents that are not held out.

    ``labels``: ``doc_id`` and ``toxic`` (0 or 1; other rows are left out). At most
    ``MOST_LABELLED`` labelled rows are used. Without any, all scores are 0.5.
    """
    used = (labels.filter(~held_out(folds) & F.col("toxic").isin(0, 1))
                  .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    labelled = stored(docs.select("doc_id", "text").join(used, "doc_id").select("text", "toxic"), "labelled")
    lexicon = learn_lexicon(labelled)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, float] = {}
        for batch in slices(batches, "text"):
            sums = context_sums(batch.column("text"), lexicon, known)
            yield pa.RecordBatch.from_arrays([*map(pa.array, sums.T), batch.column("toxic")], [*"abcd", "toxic"])

    seen = np.array(labelled.transform(in_arrow, features, "a double, b double, c double, d double, toxic int").collect(), float)
    return Scorer(lexicon, fit_logistic(seen[:, :4], seen[:, 4]) if len(seen) else np.zeros(5))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. Learns as :func:`learn`
    says. Null and empty texts are scored like texts without a match.
    """
    scorer = learn(docs, labels, folds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scorer(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)],
                                             ["doc_id", "held_out", "score"])

    return docs.select(F.col("doc_id").cast("long"), held_out(folds).alias("held_out"), "text").transform(
        in_arrow, score, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``docs``, whatever its other columns, without the texts scored 0.5 or more."""
    scorer = learn(docs, labels, folds)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in scorer(batches):
            yield batch.filter(pa.array(scores < 0.5))

    return docs.transform(in_arrow, keep, docs.schema)
