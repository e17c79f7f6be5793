"""Documents drawn at random so that their words are distributed like those of a target corpus.

Runs of one to three words are hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and a
document's weight is the sum over its runs. Adding Gumbel noise to the weights and
taking the highest draws without replacement in proportion to them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.radix_sort import radix_ranked
from crashlens.llm.words import ALPHANUMERIC, split_words, text_slices
from crashlens.session import stored

#: Buckets that runs of words are hashed into, and the most words in a run.
BUCKETS = 10_000
LONGEST_RUN = 3

#: Gains, weights and noise are whole numbers: thousandths of a natural logarithm.
SCALE = 1000


def zero_byte_tables() -> np.ndarray:
    """For 2**k zero bytes, each byte of a CRC-32 and its value: what that part becomes when they are appended."""
    crcs = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crcs = np.where(crcs & 1, crcs >> 1 ^ np.uint32(0xEDB88320), crcs >> 1)
    parts = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [crcs[parts & 255] ^ parts >> 8]
    while len(tables) < 32:
        tables.append(shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def shifted(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


ZERO_BYTES = zero_byte_tables()


def joined_crcs(crcs: np.ndarray, next_crcs: np.ndarray, next_sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of byte strings followed by others, from the CRC-32 of both and the others' lengths."""
    crcs = crcs.copy()
    for k in range(int(next_sizes.max(initial=0)).bit_length()):
        odd = np.flatnonzero(next_sizes >> k & 1)
        crcs[odd] = shifted(crcs[odd], ZERO_BYTES[k])
    return crcs ^ next_crcs


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each run of words, the text that it is in, and the number of words of each text."""
    words, owners = split_words(texts, ALPHANUMERIC)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    distinct = [b" " + word.encode() for word in coded.dictionary.to_pylist()]
    alone = np.array([zlib.crc32(word[1:]) for word in distinct], np.uint32)[codes]
    spaced = np.array([zlib.crc32(word) for word in distinct], np.uint32)[codes]
    sizes = np.array([len(word) for word in distinct], np.int64)[codes]
    crcs, firsts, found = alone, np.arange(len(codes)), []
    for more in range(1, LONGEST_RUN + 1):
        found.append((crcs % BUCKETS, owners[firsts]))
        inside = firsts + more < len(codes)
        inside[inside] = owners[firsts[inside] + more] == owners[firsts[inside]]
        firsts = firsts[inside]
        crcs = joined_crcs(crcs[inside], spaced[firsts + more], sizes[firsts + more])
    buckets, texts_of = (np.concatenate(x) for x in zip(*found))
    return buckets, texts_of, np.bincount(owners, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` (column ``text``) fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches, "text", 4 << 20):
            total += np.bincount(run_buckets(batch.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    # One row for each bucket, whatever the number of texts.
    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target, with one run more in each bucket of both."""
    both = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    gains = [math.floor(SCALE * math.log((t + 1.0) * both[0] / ((s + 1.0) * both[1]))) for s, t in zip(source.tolist(), target.tolist())]
    return np.array(gains, np.int64)


def with_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (runs of words) and ``weight`` of each document."""
    longs = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    schema = T.StructType([documents.schema["doc_id"], *longs])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            buckets, owners, n_words = run_buckets(batch.column("text"))
            # Sums of whole numbers stay exact in doubles up to 2**53.
            weight = np.bincount(owners, gains[buckets], batch.num_rows).astype(np.int64)
            columns = [n_words.astype(np.int64), np.bincount(owners, minlength=batch.num_rows).astype(np.int64), weight]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], schema.names)

    return documents.select("doc_id", "text").mapInArrow(weighed, schema)


def gumbel_noise(key: Column, seed: int) -> Column:
    """The same noise for the same ``key`` and ``seed``, of the Gumbel distribution times ``SCALE``."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` or more, those like the texts of ``target`` most likely.

    Returns every document: ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight
    with noise) and ``rank``, from 1 on for those drawn, by falling score and then by
    ``doc_id``, a whole number; null ids come last. It is null for the others. Null texts have
    no words and weight 0. Rows with one ``doc_id`` are drawn each on their own.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = with_weights(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = stored(scored)
    enough = F.col("n_words") >= min_words
    count, highest = scored.where(enough).agg(F.count("*"), F.max("score")).first()
    keys = {
        "below_highest": F.lit(highest or 0) - F.col("score"),
        "no_id": F.col("doc_id").isNull().cast("long"),
        # With the sign bit flipped, signed numbers are in order as unsigned ones.
        "by_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).bitwiseXOR(F.lit(-(1 << 63))),
    }
    ranked = radix_ranked(scored.where(enough).withColumns(keys), list(keys))
    drawn = count * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionAll(
        scored.where(~enough).select(*columns, F.lit(None).cast("long"))
    )


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``importance_sample`` of the table ``documents`` with the table ``benchmark`` as target."""
    return importance_sample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
