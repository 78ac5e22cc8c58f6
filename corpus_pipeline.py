"""Clean and pack a corpus: language, repeated lines, near duplicates, repeated passages, packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import language, linedups, neardups, passages, queries
from riskloom.llm.storage import stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told, and null texts with them.

    The others keep their language label, and get the predicted one where they have none. Where no document has
    a known language, none can be learned, and the letters alone decide.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_set_aside(docs), model).where(F.col("lang_pred") != language.UNKNOWN)
    return _restored(found, docs, lang=F.coalesce(F.col("_others")["lang"], F.col("lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one, and drop documents of which nothing is left. Null texts stay."""
    left = linedups.drop_repeated_lines(_set_aside(docs), "doc_id")
    return _counted(left.where((F.col("n_removed") == 0) | (F.trim("text") != "")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares five-word shingles to 80 % or more."""
    groups = neardups.near_duplicates(docs, "doc_id", size=5, percent=80)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus, and drop documents of which nothing is left. A null text becomes empty."""
    left = passages.remove_repeats(_set_aside(docs), "doc_id")
    # A cut may leave part of a character, which goes too; a replacement character of the text itself stays.
    whole = F.udf(lambda data: None if data is None else bytes(data).decode("utf-8", "ignore"), "string")
    text = F.coalesce(whole(F.when(F.col("n_removed") > 0, F.col("kept"))), F.col("kept").cast("string"))
    return _counted(left.withColumn("text", text).where((F.col("n_removed") == 0) | (F.trim("text") != "")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1,024 tokens."""
    return queries.packed(docs)


def _set_aside(docs: DataFrame) -> DataFrame:
    """Keys and texts, with all other columns in one, where no column that an operator adds can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias("_others"))


def _restored(df: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with some of them changed."""
    kept = {c: F.col(c) if c in ("doc_id", "text") else F.col("_others").getField(c) for c in docs.columns}
    return df.select(*((changed.get(c, column)).alias(c) for c, column in kept.items()))


def _counted(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters brought up to date."""
    if "n_chars" not in docs.columns:
        return _restored(df, docs)
    return _restored(df, docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
