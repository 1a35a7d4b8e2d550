"""Predict the language of texts from known words, and from character n-grams for unknown ones.

fit() counts words per language in labelled texts and keeps the logarithm of
their smoothed relative frequency. A word that the model knows adds those; for
any other word each language falls back to the longest character n-grams that it
knows, from four characters down to one, at a discount for every step. A language
that knows only short pieces of a word so scores below one that knows long ones.

The fit takes at most about `max_docs` labelled texts of each language, chosen by a hash of
their ids, and keeps all of their words and n-grams, so the model stops growing when the corpus
holds that many. Prediction reads every text whole, in the task that reads it.

Texts that are null or hold no letters get the language `und` with score 0. A
text whose letters the model has never seen gets the language with most training
words.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldrank.llm.common import held_out, read_table
from coldrank.session import reliable_checkpoint

MAX_DOCS = 2_500
LONGEST = 4
# Log discount for each character by which an n-gram is shorter than the longest.
BACKOFF = math.log(0.4)
SMOOTHING = 0.5
# Scores of words the model doesn't know are remembered, for so many words at a time.
MEMORY = 200_000
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


class Model:
    """Log frequencies by language: a row of `word_scores` for each of `words`, of `gram_scores` for each of `grams`.

    gram_scores holds NaN where a language doesn't know an n-gram, and ends with a row for what no language knows.
    """

    def __init__(self, languages: list[str], prior: np.ndarray, words: dict[str, int], word_scores: np.ndarray,
                 grams: dict[str, int], gram_scores: np.ndarray):
        self.languages, self.prior, self.words, self.word_scores = languages, prior, words, word_scores
        self.grams, self.gram_scores = grams, gram_scores
        self.memory: dict[str, np.ndarray] = {}

    def unseen(self, word: str) -> np.ndarray:
        """For an unknown word, each language's mean over all positions of the longest n-gram that it knows there."""
        score = self.memory.get(word)
        if score is None:
            marked, grams, nothing = f" {word} ", self.grams, len(self.grams)
            pieces = [[grams.get(marked[start : start + size], nothing) if start + size <= len(marked) else nothing
                       for size in range(LONGEST, 0, -1)] for start in range(len(marked) - 1)]
            found = self.gram_scores[pieces]  # position, size, language
            longest = found[:, -1]
            for i in range(LONGEST - 2, -1, -1):
                longest = np.where(np.isnan(found[:, i]), longest, found[:, i])
            score = np.where(np.isnan(longest), self.gram_scores[nothing + 1], longest).mean(axis=0)
            if len(self.memory) >= MEMORY:
                self.memory.clear()
            self.memory[word] = score
        return score

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its probability under the model."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        rows, times, total = [], [], self.prior.copy()
        for word, n in Counter(WORD.findall(text.lower())).items():
            row = self.words.get(word)
            if row is None:
                total += n * self.unseen(word)
            else:
                rows.append(row)
                times.append(n)
        if rows:
            total += np.asarray(times, np.float64) @ self.word_scores[rows]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _counted(counts: DataFrame, key: str, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The row of each key, and how often each language has it."""
    found = counts.select(key, "lang", "n").toPandas()
    rows, keys = pd.factorize(found[key], sort=True)
    table = np.zeros((len(keys), len(languages)))
    table[rows, pd.Categorical(found["lang"], languages).codes] = found["n"]
    return {k: i for i, k in enumerate(keys)}, table


def fit(docs: DataFrame, max_docs: int = MAX_DOCS) -> Model:
    """Learn from the rows whose text and lang are not null."""
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros(0), {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.filter(draw < F.element_at(share, F.col("lang")))
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counted = reliable_checkpoint(sample.select("lang", found.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    marked = F.concat(F.lit(" "), F.col("word"), F.lit(" "))

    def pieces_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda at: F.substr(marked, at, F.lit(size)))

    pieces = F.filter(F.flatten(F.array(*map(pieces_of, range(1, LONGEST + 1)))), lambda piece: piece != " ")
    pieces = counted.select("lang", "n", F.explode(pieces).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    languages = sorted(sizes)
    words, word_counts = _counted(counted, "word", languages)
    grams, gram_counts = _counted(pieces, "gram", languages)
    seen = word_counts.sum(axis=0) + SMOOTHING
    word_scores = np.log((word_counts + SMOOTHING) / (seen + SMOOTHING * len(words)))
    # n-grams of one length compete with each other; shorter ones cost a step each
    lengths, gram_scores = np.array([len(g) for g in grams]), np.full((len(grams) + 2, len(languages)), np.nan)
    for size in range(1, LONGEST + 1):
        own = lengths == size
        counts = gram_counts[own]
        with np.errstate(divide="ignore"):
            scores = np.log(counts / np.maximum(counts.sum(axis=0), 1))
        gram_scores[:-2][own] = np.where(counts > 0, scores + BACKOFF * (LONGEST - size), np.nan)
    gram_scores[-1] = np.log(SMOOTHING / (gram_counts.sum(axis=0) + 1)) + BACKOFF * LONGEST
    return Model(languages, np.log(seen / seen.sum()), words, word_scores.astype(np.float32), grams, gram_scores.astype(np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score) for every row. The model, of bounded size, is sent to each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        for batch in batches:
            guesses = [known.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([g[0] for g in guesses], pa.string()), pa.array([g[1] for g in guesses], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them took no part in the fit."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
