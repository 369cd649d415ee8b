"""From raw documents to packed training sequences, in stages that each read what the one before stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm import decontaminate, packing, pii, simhash, toxicity
from ferrule.llm.support import stored
from ferrule.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not call toxic."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.filter(toxicity.in_training_part(F.col("doc_id"))))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id."""
    found = simhash.near_duplicates(docs, shingle=4, distance=4)
    extra = stored(found.filter(F.col("id") != F.col("component")).select(F.col("id").alias("doc_id")), "near-duplicates")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    found = stored(leaks.select(F.col("id").alias("doc_id")).distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` counted anew."""
    masked = pii.mask_personal_data(docs, pii.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, with the sequence of 2048 tokens and the offset where it goes."""
    return packing.pack_texts(docs).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
