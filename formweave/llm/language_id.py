"""Language identification: whole words first, then ever shorter character n-grams.

A known word scores its log frequency in each language. An unseen word scores the mean over its
character n-grams of the greatest length of which the model knows any. The model is fitted with
Spark on a bounded sample of labelled documents; documents are scored in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formweave.llm.tables import read

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Scores of new words that a task remembers before it starts afresh.
REMEMBERED = 300_000


@dataclass
class LanguageModel:
    """Log frequencies per language of words, and of n-grams by length; ``prior`` holds those of the languages."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray


def fit(
    labelled: DataFrame, sample_docs: int = 1000, vocabulary: int = 20_000, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model on about ``sample_docs`` documents of each language, chosen by a hash of the text.

    It keeps the ``vocabulary`` most frequent words and n-grams of each length and language. Rows
    without text or language teach nothing; without any row the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), {}, {}, np.zeros((0, 0)), np.zeros((0, 0)))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, sample_docs / sizes[k])]), F.col("lang"))
    words = (
        rows.filter(draw < share)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.count("*").alias("n"))
    )
    padded = F.concat(F.lit("<"), F.col("gram"), F.lit(">"))
    parts = [
        words.filter(F.length(padded) >= size)
        .select("lang", "n", F.explode(_ngrams(padded, size)).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("size", F.lit(size))
        for size in range(1, LONGEST + 1)
    ]
    counts = words.withColumn("size", F.lit(0))
    for part in parts:
        counts = counts.unionByName(part)
    frequent = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram"))
    kept = counts.withColumn("rank", frequent).filter(F.col("rank") <= vocabulary).drop("rank").toPandas()
    tables = []
    for of_kind in (kept[kept["size"] == 0], kept[kept["size"] > 0]):
        index = {g: i for i, g in enumerate(sorted(set(of_kind["gram"])))}
        n = np.zeros((len(index), len(languages)))
        at = of_kind["lang"].map(languages.index).to_numpy(int)
        n[of_kind["gram"].map(index).to_numpy(int), at] = of_kind["n"]
        lengths = np.array([len(g) for g in index], int)
        tables.append((index, n, lengths))
    (words_at, word_n, _), (grams_at, gram_n, lengths) = tables
    gram_scores = np.zeros_like(gram_n)
    for size in range(1, LONGEST + 1):
        own = lengths == size
        gram_scores[own] = _log_shares(gram_n[own])
    prior = _log_shares(np.array([[sizes[k] for k in languages]], float).T)[:, 0]
    return LanguageModel(languages, prior, words_at, grams_at, _log_shares(word_n), gram_scores)


def _ngrams(text, size: int):
    return F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size)))


def _log_shares(n: np.ndarray) -> np.ndarray:
    """Logarithms of smoothed shares within each column."""
    return np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n))) if len(n) else n


class Scorer:
    """Scores texts in one task, and remembers the scores of words that the model does not know."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.index = dict(self.model.words)
        self.scores = self.model.word_scores

    def _learn(self, words: list[str]) -> None:
        grams, flat, sizes = self.model.grams, [], []
        for word in words:
            padded, found = f"<{word}>", []
            for size in range(min(LONGEST, len(padded)), 0, -1):
                found = [grams[g] for i in range(len(padded) - size + 1) if (g := padded[i : i + size]) in grams]
                if found:
                    break
            flat += found
            sizes.append(len(found))
        sizes = np.array(sizes)
        owner = np.repeat(np.arange(len(words)), sizes)
        own = self.model.gram_scores[np.array(flat, int)] if flat else np.zeros((0, len(self.model.languages)))
        sums = np.stack([np.bincount(owner, x, len(words)) for x in own.T], axis=1)
        self.index.update(zip(words, range(len(self.scores), len(self.scores) + len(words))))
        self.scores = np.concatenate([self.scores, sums / np.maximum(sizes, 1)[:, None]])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most likely language of each text and its probability."""
        languages, chances = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.model.languages:
            return languages, chances
        if len(self.index) > len(self.model.words) + REMEMBERED:
            self._start_afresh()
        found = [WORD.findall(t.lower()) if t and any(map(str.isalpha, t)) else None for t in texts]
        new = set().union(*[w for w in found if w]) - self.index.keys()
        if new:
            self._learn(sorted(new))
        get = self.index.__getitem__
        for i, words in enumerate(found):
            if words is None:
                continue
            total = self.model.prior + self.scores[np.fromiter(map(get, words), int, len(words))].sum(axis=0)
            chance = np.exp(total - total.max())
            best = int(total.argmax())
            languages[i], chances[i] = self.model.languages[best], float(chance[best] / chance.sum())
        return languages, chances


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the other columns of ``docs`` and leave the text out.

    A text that is null or has no letter is ``und`` with score 0. Only the text is looked at. Columns
    of ``docs`` named ``lang_pred`` or ``score`` are replaced; rows are kept one for one.
    """
    others = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    source = docs.select(*others, F.col(text_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                languages, chances = scorer.predict(batch.column(len(others)).to_pylist())
                columns = [batch.column(i) for i in range(len(others))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(languages, pa.string()), pa.array(chances, pa.float64())],
                    [*others, "lang_pred", "score"],
                )

    schema = source.drop(text_col).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return source.mapInArrow(score, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest are held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit(docs.filter("not held_out and doc_id is not null"))
    return identify(docs.select("doc_id", "held_out", "text"), model)
