"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it kept, and the folder
with the tables it needs besides.  The last one gives the training texts: a
row for every copy of a document that the mix takes, whole or in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from playlake.llm.columns import numbered, text_key
from playlake.session import ensure_checkpoint_dir, new_workspace
from playlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, result_col="_toxicity")
    return scored.where(~F.col("_toxicity.toxic")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    ensure_checkpoint_dir(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark text."""
    ensure_checkpoint_dir(spark)
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaked = found.where(F.col("n_hit") > 0).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).distinct()
    rows, names = numbered(docs)
    same = F.col(names["doc_id"]).eqNullSafe(F.col("_id")) & (text_key(F.col(names["text"])) == F.col("_key"))
    return rows.join(leaked, same, "left_anti").toDF(*names)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    found = secrets.find_secrets(docs, result_col="_secrets")
    text = F.when(F.size("_secrets") > 0, secrets.redact(F.col("text"), F.col("_secrets"))).otherwise(F.col("text"))
    n_chars = F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("text", text).withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the mix: ``copy`` numbers the copies of a document from 1,
    ``taken`` counts the words of each."""
    ensure_checkpoint_dir(spark)
    n_chars = F.when(F.col("taken") < F.col("size"), F.length("text")).otherwise(F.col("n_chars"))
    return mixing.dealt_texts(mixing.mix(docs)).withColumn("n_chars", n_chars.cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
