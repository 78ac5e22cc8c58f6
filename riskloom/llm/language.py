"""Language identification by word frequencies, backing off to character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of letters.
WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and of character n-grams, padded with spaces."""

    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]


def training_sample(df: DataFrame, language: str, key: str, rows: int) -> DataFrame:
    """At most ``rows`` documents of each language, those whose keys have the smallest hashes.

    Only hashes below a bound that each language's count sets, about four times ``rows`` of them, are
    ranked, so the task that ranks a language doesn't grow with the corpus.
    """
    ids = df.select(key, language, F.xxhash64(key).alias("_hash")).where(F.col(language).isNotNull())
    sizes = ids.groupBy(language).agg(F.count(F.lit(1)).alias("_size"))
    position = F.col("_hash") / F.lit(2.0**64) + 0.5
    low = ids.join(F.broadcast(sizes), language).where(position <= F.lit(4.0 * rows) / F.col("_size"))
    order = Window.partitionBy(language).orderBy("_hash", key)
    chosen = low.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= rows)
    return df.join(F.broadcast(chosen.select(key)), key, "left_semi")


def _log_frequencies(counts: pd.DataFrame, languages: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each term in each language."""
    table = counts.pivot_table(index="term", columns="lang", values="n", fill_value=0, aggfunc="sum").reindex(columns=list(languages), fill_value=0)
    share = np.log((table.to_numpy(float) + 0.5) / (table.to_numpy(float).sum(0) + 0.5 * max(1, len(table))))
    return dict(zip(table.index, share.astype(np.float32)))


def fit_languages(df: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", rows: int = 2000, terms: int = 50_000, longest: int = 64) -> LanguageModel:
    """Count words and character n-grams in at most ``rows`` documents of each language.

    Of either kind, the ``terms`` most frequent of each language that occur twice or more are kept,
    which bounds the model that executors receive. Words of more than ``longest`` letters, such as encoded
    data, count as words but teach no n-grams. Documents without text or language teach nothing.
    """
    sample = training_sample(df, language, key, rows).select(F.col(language).alias("lang"), F.lower(text).alias("text"))
    words = sample.select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), F.lit(1))).alias("term"))
    words = words.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n"))
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    sizes = F.array(*(F.lit(k) for k in range(1, LONGEST_GRAM + 1)))
    cuts: Column = F.flatten(F.transform(sizes, lambda k: F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - k + 1, F.lit(1))), lambda at: F.substring(padded, at, k))))
    grams = words.where(F.length("term") <= longest).select("lang", "n", F.explode(cuts).alias("term")).groupBy("lang", "term").agg(F.sum("n").alias("n"))

    def most(counts: DataFrame) -> pd.DataFrame:
        order = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
        return counts.where("n > 1").withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= terms).drop("_row").toPandas()

    known, parts = most(words), most(grams)
    languages = tuple(sorted({*known["lang"], *parts["lang"]}))
    return LanguageModel(languages, _log_frequencies(known, languages), _log_frequencies(parts, languages)) if languages else LanguageModel((), {}, {})


class WordScores(dict):
    """Lower-case word -> row of ``table`` with its log frequency in every language.

    A known word has its own frequency. An unseen one is read left to right: at each place the longest
    known n-gram counts, and where none is known, the next shorter one.
    """

    #: Words remembered by one worker; beyond that it starts afresh.
    REMEMBERED = 500_000

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        score = self.model.words.get(word)
        if score is None:
            score = self.unseen(f" {word} ")
        row = len(self)
        if row >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = score
        self[word] = row
        return row

    def unseen(self, padded: str) -> np.ndarray:
        grams, total, at, found = self.model.grams, np.zeros(len(self.model.languages), np.float32), 0, 0
        while at < len(padded):
            for size in range(LONGEST_GRAM, 0, -1):
                score = grams.get(padded[at : at + size])
                if score is not None and at + size <= len(padded):
                    total, found = total + score, found + 1
                    at += max(1, size - 1)
                    break
            else:
                at += 1
        return total / max(1, found)

    def score(self, text: str) -> np.ndarray:
        """Sum of the words' log frequencies per language."""
        if len(self) > self.REMEMBERED:
            self.clear()
        rows = [self[word] for word in WORD.findall(text.lower())]
        return self.table[rows].sum(0, dtype=float) if rows else np.zeros(len(self.model.languages))


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when the model
    has learned no language.
    """
    schema = df.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    columns = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(model)
        for batch in batches:
            names, scores = [], []
            for value in batch.column(text):
                value = value.as_py() or ""
                if not model.languages or not any(map(str.isalpha, value)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                sums = words.score(value)
                best = int(sums.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(sums - sums[best]).sum()))
            new = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in columns], columns)

    return df.mapInArrow(run, schema)
