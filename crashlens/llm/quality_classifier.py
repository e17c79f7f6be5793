"""Quality of documents, scored by boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm import boosted_trees
from crashlens.llm.folds import fold
from crashlens.llm.words import SPACED, split_words, text_slices

#: Groups of bytes whose share of a text is a feature.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&^~=+", b"|<>{}[]\\/", b"\n"]

FEATURES = [
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "commonest_word", "words_a_line",
    *(f"bytes_{i}" for i in range(len(BYTE_GROUPS))),
]

#: A document is of good quality from this score on.
THRESHOLD = 0.3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text; all 0 for null and blank texts but for the shares of bytes."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    n = len(texts)
    words, owners = split_words(texts, SPACED)
    n_words = np.bincount(owners, minlength=n)
    lengths = np.bincount(owners, pc.utf8_length(words).to_numpy(zero_copy_only=False), n)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    neighbours = np.bincount(owners[1:][(codes[1:] == codes[:-1]) & (owners[1:] == owners[:-1])], minlength=n)
    used, times = np.unique(owners << 32 | codes, return_counts=True)
    commonest = np.zeros(n)
    np.maximum.at(commonest, used >> 32, times)

    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] if n else 0 : offsets[-1] if n else 0]
    some = np.flatnonzero(sizes)
    counts = np.zeros((len(BYTE_GROUPS), n))
    for row, group in zip(counts, BYTE_GROUPS):
        if len(some):
            row[some] = np.add.reduceat(np.isin(np.arange(256), list(group))[data], offsets[some] - offsets[0], dtype=np.int64)
    words_at_least, bytes_at_least = np.maximum(n_words, 1), np.maximum(sizes, 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            lengths / words_at_least,
            np.bincount(used >> 32, minlength=n) / words_at_least,
            neighbours / words_at_least,
            commonest / words_at_least,
            n_words / (counts[-1] + 1),
            *(counts / bytes_at_least),
        ]
    )


def training_rows(documents: DataFrame, labels: DataFrame, usable: Column, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``max_rows`` labelled documents, the same ones for the same tables.

    Of several documents with one id, that with the smallest statistics counts.
    """
    known = labels.where(usable & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    schema = T.StructType(
        [
            T.StructField("label", T.LongType()),
            T.StructField("quality", T.IntegerType()),
            T.StructField("statistics", T.ArrayType(T.DoubleType())),
        ]
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            table = text_statistics(batch.column("text"))
            offsets = pa.array(np.arange(0, table.size + 1, table.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("quality").cast(pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))],
                schema.names,
            )

    # At most max_rows pairs of numbers go to the executors, and as many rows of statistics come back.
    chosen = chosen.withColumn("label", F.xxhash64("doc_id", "quality"))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "quality", "text")
    found = rows.mapInArrow(described, schema).groupBy("label", "quality").agg(F.min("statistics").alias("statistics")).toArrow()
    table = np.array(found.column("statistics").to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(table.T)
    return table[order], found.column("quality").to_numpy()[order]


def score_quality(documents: DataFrame, trees: boosted_trees.Trees) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality by ``trees``; texts without words are scored too."""
    schema = T.StructType([documents.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            score = pa.array(trees.probability(text_statistics(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], schema.names)

    return documents.select("doc_id", "text").mapInArrow(scored, schema)


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 20_000) -> boosted_trees.Trees:
    """Trees learned from the ``quality`` (0 or 1) of at most ``max_rows`` labelled documents.

    ``usable`` restricts the rows of ``labels`` to learn from. Labels that are
    null or of no document count for nothing.
    """
    return boosted_trees.fit(*training_rows(documents, labels, F.lit(True) if usable is None else usable, max_rows))


def keep_good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` whose score is ``threshold`` or more."""
    trees = fit_quality(documents, labels, fold(5) != 0)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            yield batch.filter(pa.array(trees.probability(text_statistics(batch.column("text"))) >= threshold))

    return documents.mapInArrow(good, documents.schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A score for each row of the table ``documents``, learned from four fifths of the table ``labels``.

    Returns ``doc_id``, ``held_out`` (the document's label was not learned from),
    ``score`` and ``predicted`` (1 for good quality).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    trees = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"), fold(5) != 0)
    return score_quality(documents, trees).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
