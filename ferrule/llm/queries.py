"""The operators of this package over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm import (
    alignment, decontaminate, embedding_dedup, filter_audit, packing, pii, quality, secrets, simhash, substring_dedup, toxicity,
    url_reputation, warc,
)
from ferrule.session import run_folder
from ferrule.sources.tables import read_table

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and keeper of every embedding at a cosine of 0.93 within its label."""
    found = embedding_dedup.near_duplicates(read_table(spark, sf_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    found = pii.find_personal_data(docs, pii.train(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(number, pii.KINDS), F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4, distance=4)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_reputation.judge_pages(read_table(spark, sf_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.filter(toxicity.in_training_part(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), (~toxicity.in_training_part(F.col("id"))).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every tokenised document goes in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_texts(read_table(spark, sf_dir, "documents"), vocabulary, with_ids=False)
    return packed.withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same 20 in a row."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, sf_dir, "documents"), window=20)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents most like those labelled good, in the share that labels call good."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    good = labels.filter(F.col("quality") == 1).select(F.col("doc_id").alias("id"))
    return quality.resample(read_table(spark, sf_dir, "documents"), good, share).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    found = decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, digest and record type of every page, as read back from web archives written here."""
    path = f"{run_folder(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, sf_dir, "pages"), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return warc.read_archives(spark, path, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common the linked pairs are."""
    found = alignment.align_tokens(read_table(spark, sf_dir, "documents", "doc_id", "text"), with_groups=False)
    return found.withColumnRenamed("id", "doc_id").drop("groups")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, found through a new ledger."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    versions = docs.select(F.col("doc_id").alias("path"), F.lit(1).alias("version"), F.col("text").alias("content"))
    found = secrets.scan_history(versions, run_folder(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    base = F.filter("findings", lambda f: f["kind"].isin(kinds))

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("path").alias("doc_id"), *map(number, kinds), F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    labels = read_table(spark, sf_dir, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.compare_orders(filter_audit.failed_filters(read_table(spark, sf_dir, "documents")), labels)
