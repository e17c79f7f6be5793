"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most ``k`` of their 64 bits differ in at most
one bit of some segment when they are cut into ``k // 2 + 1`` segments. Each
segment of each distinct fingerprint is therefore looked up, as it is and with
one bit changed, in a table of all segments, and the fingerprints found are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.words import SPACED, split_words, text_slices
from crashlens.operators.components import connected_components
from crashlens.session import stored

#: For each byte a number that has its eight bits in eight bytes, so that sums of up to 255 of them count bits.
BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes the number whose bits are set in over half of the run; 0 for no hashes."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    sizes = counts[some]
    parts = -(-sizes // 255)
    part_starts = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(part_starts, parts)
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + 255 * within
    sums = np.add.reduceat(BIT_LANES[hashes.view(np.uint8).reshape(-1, 8)], starts, axis=0)
    totals = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64), part_starts, axis=0, dtype=np.int64)
    out[some] = np.packbits(2 * totals > sizes[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text over XXH64 (seed 42) of its lower-cased shingles, repeats included.

    A text of fewer words is one shingle; one without words has the fingerprint 0.
    """
    words, owners = split_words(texts, SPACED)
    n_words = np.bincount(owners, minlength=len(texts))
    firsts = np.cumsum(n_words) - n_words
    counts = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    joined = words
    for offset in range(1, shingle):
        following = pa.concat_arrays([words.slice(offset), pa.array([""] * min(offset, len(words)), pa.string())])
        joined = pc.binary_join_element_wise(joined, following, " ")
    place = np.arange(len(words)) - firsts[owners]
    shingles = joined.filter(pa.array(place < counts[owners])).to_pylist()
    begins = np.cumsum(counts) - counts
    for text in np.flatnonzero((n_words > 0) & (n_words < shingle)):
        shingles[begins[text]] = " ".join(words.slice(firsts[text], n_words[text]).to_pylist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in shingles), np.uint64, len(shingles))
    return majority_bits(hashes, counts)


def fingerprint_table(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` of each document, stored."""
    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("text_key", T.LongType()),
            T.StructField("fingerprint", T.LongType()),
        ]
    )

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            found = pa.array(fingerprints(batch.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), found], schema.names)

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return stored(rows.mapInArrow(fingerprinted, schema))


def close_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    A pair that is close in several segments may be listed several times.
    """
    n_segments = max_bits // 2 + 1
    bounds = [64 * i // n_segments for i in range(n_segments + 1)]

    def segments(keys) -> list:
        return [
            F.struct(F.lit(i).alias("segment"), key.alias("value"))
            for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
            for key in keys(F.shiftrightunsigned(F.col("fingerprint"), low).bitwiseAND(F.lit(2 ** (high - low) - 1 if high - low < 64 else -1)))
        ]

    # Of two segments that differ in one bit, one has it set: clearing set bits finds each such pair once.
    bits = [0, *(1 << i if i < 63 else -(1 << 63) for i in range(max(high - low for low, high in zip(bounds, bounds[1:]))))]
    table = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*segments(lambda key: [key]))).alias("at"))
    whole = fingerprints.select("fingerprint", F.explode(F.array(*segments(lambda key: [key]))).alias("at"))
    changed = F.filter(F.array(*map(F.lit, bits)), lambda bit: F.col("at.value").bitwiseAND(bit) == bit)
    probes = whole.select(F.col("fingerprint").alias("a"), "at.segment", F.col("at.value"), F.explode(changed).alias("bit"))
    probes = probes.select("a", "segment", F.col("value").bitwiseXOR(F.col("bit")).alias("value"), "bit")
    table = table.select("b", "at.segment", "at.value")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    once = (F.col("bit") != 0) | (F.col("a") < F.col("b"))
    return probes.join(table, ["segment", "value"]).where(close & once).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row for each document: ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest ``doc_id`` of the group), ``text_key``
    and ``first``, true for the document of the group that stays: the one of the
    smallest id, and among equal ids of the smallest ``text_key``; null ids come
    last. Rows alike in id and text are all marked. Texts without words, null
    included, form one group.
    """
    prints = fingerprint_table(documents, shingle)
    member = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(member).alias("member")))
    roots = connected_components(close_fingerprints(distinct, max_bits)) if max_bits else None
    groups = distinct.withColumn("root", F.col("fingerprint"))
    if roots:
        roots = roots.withColumnRenamed("node", "fingerprint")
        groups = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    kept = groups.groupBy("root").agg(F.min("member").alias("kept"))
    groups = stored(groups.join(kept, "root").select("fingerprint", "kept"))
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("kept.doc_id").alias("component_id"),
        "text_key",
        (F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))).alias("first"),
    )


def without_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near duplicates."""
    first = near_duplicates(documents, shingle, max_bits).where("first").select("doc_id", "text_key").distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    same = rows["id"].eqNullSafe(first["doc_id"]) & (rows["key"] == first["text_key"])
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``near_duplicates`` of the table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
