"""The text operations as jobs over stored tables.

Every function takes the session and the folder of the tables, reads whole
tables and returns one row per document unless it says otherwise. Vocabulary
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairtally.llm.bpe import encoding_digests
from fairtally.llm.centroids import cluster_vectors
from fairtally.llm.decontamination import contamination_report
from fairtally.llm.language_model import score_texts
from fairtally.llm.licenses import license_notices
from fairtally.llm.near_duplicates import near_duplicate_groups
from fairtally.llm.quality_classifier import resample
from fairtally.llm.quality_rules import quality_measures
from fairtally.llm.repeated_passages import remove_repeats
from fairtally.llm.token_counts import count_tokens
from fairtally.llm.token_files import read_token_files, token_file_index, write_token_files
from fairtally.llm.toxicity import fit, score_toxicity
from fairtally.session import scratch_path


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def good_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return table(spark, tables, "labels").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    return quality_measures(table(spark, tables, "documents"))


def quality_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Importance weight of every document, and whether the sample holds it."""
    rows = resample(table(spark, tables, "documents"), good_documents(spark, tables))
    return rows.select(F.col("id").alias("doc_id"), "log_ratio", "draw", "kept")


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words that every document shares with passages of the benchmark."""
    return contamination_report(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, tables, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def subword_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return encoding_digests(table(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048."""
    counts = count_tokens(table(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_notices(table(spark, tables, "documents"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Store the token ids of every document, then index the stored files."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), path, end_id=2)
    return token_file_index(read_token_files(spark, path))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document; a seventh is held out of training."""
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest of 40 centroids for every vector, after five rounds of moving them."""
    rows = cluster_vectors(table(spark, tables, "embeddings"), clusters=40, rounds=5, salt="2:")
    return rows.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    return remove_repeats(table(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
