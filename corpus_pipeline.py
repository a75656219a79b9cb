"""From raw documents to packed training sequences, in five stages.

    run(spark, folder)

reads ``documents``, ``labels`` and ``benchmark`` from the folder. Every stage
takes the rows its predecessor kept and is written down before the next begins,
so a lost executor costs no more than its share of the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dendrite.llm.decontamination import mark_contamination, without_spans
from dendrite.llm.near_duplicates import keep_one_of_each
from dendrite.llm.packing import pack_documents
from dendrite.llm.quality import (KEEP_AT, labelled_statistics, labels_to_learn, learn_quality, score_texts,
                                  with_statistics)
from dendrite.llm.repeated_passages import without_repeats
from dendrite.session import saved


def _counted(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``n_chars`` brought up to date after texts changed."""
    if "n_chars" in columns:
        documents = documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return documents.select(*columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores under its threshold.
    All are kept if no document has a label to learn from."""
    described = with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics")
    model = learn_quality(labelled_statistics(described, labels_to_learn(spark, sf_dir)))
    if not model.learned:
        return docs
    scored = score_texts(docs, model, into="_quality")
    return scored.where(F.col("_quality") >= KEEP_AT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return _counted(without_repeats(docs), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark."""
    found = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into="_found")
    return _counted(found.withColumn("text", without_spans(F.col("text"), F.col("_found.spans"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
