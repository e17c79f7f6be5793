"""Preparation of a text corpus for training: from raw documents to packed sequences.

``run(spark, folder)`` applies ``STAGES`` in turn to the table ``documents`` in
``folder``, which also holds the tables ``labels`` and ``benchmark``. The result of
each stage is written to the folder that the cluster shares and read again, so
that a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.packing import pack_texts
from crashlens.llm.phrase_index import without_contaminated
from crashlens.llm.quality_classifier import keep_good_documents
from crashlens.llm.repeated_lines import without_repeated_lines
from crashlens.llm.simhash import without_near_duplicates
from crashlens.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, accepts."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    return without_repeated_lines(docs).where("n_removed_lines = 0 or trim(text) != ''").drop("n_removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences that hold all tokens of the documents."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of the tables in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
