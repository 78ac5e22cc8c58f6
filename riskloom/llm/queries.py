"""Named jobs over a folder of corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import alignment, bpe, language, linedups, neardups, neighbours, packing, passages, quality, sharding, vectordups
from riskloom.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A file of the folder with public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Number of the fold that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every whole text, decode it again, and return digests of the ids and of the decoded text."""
    vocabulary = _vocabulary("word_bpe_49k.json")
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    model = quality.fit_quality(documents, labels, "quality")
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packed(_table(spark, folder, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    """Every document's token pieces with the sequence and offset that each has."""
    pieces = packing.token_pieces(documents, _vocabulary("byte_bpe_50k.json"))
    return packing.pack(stored(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards whose row counts differ by one at most.

    The keys are document ids, so equal texts may lie in different shards: a text that makes up more
    than a fortieth of all rows couldn't stay together under this law.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.ring_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    documents = _table(spark, folder, "documents")
    model = language.fit_languages(documents.where(_fold(3) != 1))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    found = neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and surviving row of every embedding."""
    return vectordups.linked_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return neardups.near_duplicates(_table(spark, folder, "documents"), "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 100 bytes or more that occurs earlier in the corpus."""
    found = passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return linedups.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how often their linked ids meet in the corpus."""
    documents = _table(spark, folder, "documents")
    spans = stored(alignment.token_spans(documents, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")))
    links = alignment.link_counts(spans, stored(alignment.pair_counts(spans)))
    groups = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = alignment.token_groups(spans).select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups).join(links, "doc_id", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_best", "count_sum")), "groups_sha256")
