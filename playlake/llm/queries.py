"""The text operators applied to the named tables; each function takes
``(spark, tables_root)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (
    decontamination,
    jaccard_join,
    mixing,
    near_duplicates,
    page_text,
    pseudo_likelihood,
    quality,
    sanitise,
    secrets,
    token_alignment,
    toxicity,
    warc,
)
from playlake.session import ensure_checkpoint_dir, new_workspace
from playlake.sources.tables import read_table


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _digests(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Per row: the number of spans of each kind, the SHA-256 of those spans
    as text, and all spans as text."""
    known = F.filter(spans, lambda s: s["rank"] < len(kinds))
    return found.select(
        "doc_id",
        *[F.size(_of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"),
    )


def personal_data(spark: SparkSession, tables_root: str) -> DataFrame:
    """Personal data in every document, and the words that give it away."""
    ensure_checkpoint_dir(spark)
    found = sanitise.find_personal_data(read_table(spark, tables_root, "documents"))
    return _digests(found, "spans", sanitise.KINDS)


def document_likelihoods(spark: SparkSession, tables_root: str) -> DataFrame:
    """How well a network trained on all documents predicts each one's words."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_root, "documents")
    network = pseudo_likelihood.train_network(docs)
    return pseudo_likelihood.score_documents(docs, network).select("doc_id", "likelihood.*")


def document_toxicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = read_table(spark, tables_root, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_root, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", "toxicity.*")


def near_duplicate_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    ensure_checkpoint_dir(spark)
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    ensure_checkpoint_dir(spark)
    mixed = mixing.mix(read_table(spark, tables_root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, tables_root: str) -> DataFrame:
    """Credentials in every document."""
    found = secrets.find_secrets(read_table(spark, tables_root, "documents").select("doc_id", "text"))
    return _digests(found, "secrets", list(secrets.KNOWN))


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(read_table(spark, tables_root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which documents hold passages of benchmark texts, and how much."""
    ensure_checkpoint_dir(spark)
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark")
    )
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality statistics of every document and whether to keep it."""
    ensure_checkpoint_dir(spark)
    return quality.judge(read_table(spark, tables_root, "documents"))


def archived_pages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = new_workspace(spark, "warc")
    warc.write_archives(read_table(spark, tables_root, "pages"), folder)
    page_of = lambda c: F.regexp_extract(c, r"^<urn:x-page:(-?[0-9]+)>$", 1).try_cast("long")
    return warc.read_archives(spark, folder, with_payload=False).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"),
    )


def similar_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The group of documents with nearly the same three-word shingles that
    each document belongs to."""
    ensure_checkpoint_dir(spark)
    return jaccard_join.similar_text_groups(read_table(spark, tables_root, "documents"), shingle=3, percent=90)


def token_links(spark: SparkSession, tables_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer meet in
    every document; their files are in ``TOKENIZER_DIR`` unless said otherwise."""
    ensure_checkpoint_dir(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables_root, "documents")
    aligned, _ = token_alignment.align_tokens(documents, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    return aligned
