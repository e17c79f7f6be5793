"""Packing of documents into training sequences by best fit, with conflicts.

No sequence holds two documents of one source or of one cluster of duplicates.
Documents are dealt out at random over the tasks and packed in blocks; within a
block the open bins are kept in the order of their free space.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.phrase_index import expand
from crashlens.llm.words import text_slices

#: How text is split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of text whose tokens a process remembers: how many, and up to how many characters.
MOST_KEPT = 500_000
LONGEST_KEPT = 64


class Tokenizer(dict):
    """The tokens of each piece of text met so far, as bytes of 32-bit numbers."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        tokens = np.array(self.encoding.encode_ordinary(piece), np.int32).tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[piece] = tokens
        return tokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The tokens of each text; a null text has none.

        A token never reaches across the start of a single space, so that each
        distinct word with its space is encoded once. Texts with wider gaps are
        encoded whole.
        """
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring(texts, "  ")
        lists = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        words, owners = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        first = pa.array(np.diff(owners, prepend=-1) != 0)
        pieces = pa.chunked_array([pc.if_else(first, words, pc.binary_join_element_wise("", words, " ")), texts.filter(wide)])
        coded = pieces.combine_chunks().dictionary_encode()
        found = [self[piece] for piece in coded.dictionary.to_pylist()]
        sizes = np.array([len(tokens) // 4 for tokens in found], np.int64)
        owners = np.concatenate([owners, np.flatnonzero(wide)])
        codes = coded.indices.to_numpy(zero_copy_only=False)[np.argsort(owners, kind="stable")]
        places, _ = expand((np.cumsum(sizes) - sizes)[codes], sizes[codes])
        totals = np.bincount(np.sort(owners), sizes[codes], len(texts)).astype(np.int64)
        offsets = pa.array(np.concatenate([[0], np.cumsum(totals)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), np.int32)[places]))


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer of this process, kept from task to task."""
    return Tokenizer(ranks)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tokenizer's rank file, from this machine or any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def with_tokens(documents: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``documents`` with the tokens of their text, as ``tokens``, in its place."""
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    others = [name for name in documents.columns if name != text_col]
    schema = T.StructType([documents.schema[name] for name in others] + [T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks.value).encode
        for batch in text_slices(batches, text_col, 8 << 20):
            yield pa.RecordBatch.from_arrays([*[batch.column(x) for x in others], encode(batch.column(text_col))], schema.names)

    return documents.mapInArrow(encoded, schema)


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, all of at most ``capacity``; items go in by falling size.

    ``sources`` and ``clusters`` are numbers from 0 on, or -1 for none. Each bin
    has a bitmap of the sources and one of the clusters in it. From the bin with
    just enough space on, the first is taken that has neither of the item's. An
    item of size 0 is in conflict with nothing.
    """
    free: list[tuple[int, int]] = []
    in_sources: list[int] = []
    in_clusters: list[int] = []
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        source = 1 << sources[item] if size and sources[item] >= 0 else 0
        cluster = 1 << clusters[item] if size and clusters[item] >= 0 else 0
        at = bisect_left(free, (size, -1))
        while at < len(free) and (in_sources[free[at][1]] & source or in_clusters[free[at][1]] & cluster):
            at += 1
        if at < len(free):
            space, chosen = free.pop(at)
        else:
            space, chosen = capacity, len(in_sources)
            in_sources.append(0)
            in_clusters.append(0)
        insort(free, (space - size, chosen))
        in_sources[chosen] |= source
        in_clusters[chosen] |= cluster
        bins[item] = chosen
    return bins


def codes(values: pa.Array) -> list[int]:
    """Equal values as equal numbers from 0 on, null as -1."""
    return values.dictionary_encode().indices.fill_null(-1).to_pylist()


def pack(
    documents: DataFrame,
    capacity: int = 2048,
    block_rows: int = 4096,
    source_col: str = "source",
    cluster_col: str = "cluster",
    size_col: str = "n_tokens",
    tokens_col: str | None = None,
) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold all of ``documents``.

    Returns one row for each sequence: ``bin_id``, ``n_tokens``, ``doc_ids`` and,
    in the same order, ``starts`` and ``sizes``, the part of the document's tokens
    that lies here. A longer document is cut into full sequences and a rest, which
    is packed like any other. Documents without tokens are listed in a sequence
    too. A null source or cluster is in conflict with none. ``block_rows``
    documents are packed together at a time; of equal sizes, the one that comes first
    in its block goes first.

    With ``tokens_col``, a list of tokens for each document, their number is the
    document's size, and each sequence has its own ``tokens``: those of its parts, in
    the order of ``doc_ids``.
    """
    tokens = F.coalesce(tokens_col, F.array()) if tokens_col else F.array()
    size = F.size(tokens) if tokens_col else F.coalesce(size_col, F.lit(0))
    rows = documents.select(
        "doc_id",
        F.col(source_col).alias("source"),
        F.col(cluster_col).alias("cluster"),
        size.cast("long").alias("size"),
        tokens.cast("array<int>").alias("tokens"),
    )
    numbers = T.ArrayType(T.LongType())
    schema = T.StructType(
        [
            T.StructField("bin_id", T.StringType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(documents.schema["doc_id"].dataType)),
            T.StructField("starts", numbers),
            T.StructField("sizes", numbers),
            *([T.StructField("tokens", T.ArrayType(T.IntegerType()))] if tokens_col else []),
        ]
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, n_bins = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, block_rows):
                block = batch.slice(first, block_rows)
                size = block.column("size").to_numpy()
                rest = np.where((size % capacity == 0) & (size > 0), capacity, size % capacity)
                full = (size - rest) // capacity
                own = np.array(best_fit(rest.tolist(), codes(block.column("source")), codes(block.column("cluster")), capacity), np.int64)
                whole = np.repeat(np.arange(len(size)), full)
                start = capacity * (np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full))
                bins = np.concatenate([own, own.max(initial=-1) + 1 + np.arange(len(whole))])
                doc = np.concatenate([np.arange(len(size)), whole])
                starts = np.concatenate([size - rest, start])
                sizes = np.concatenate([rest, np.full(len(whole), capacity)])
                order = np.argsort(bins, kind="stable")
                bounds = np.searchsorted(bins[order], np.arange(bins.max(initial=-1) + 2))
                lists = [block.column("doc_id").take(pa.array(doc[order])), pa.array(starts[order]), pa.array(sizes[order])]
                offsets = pa.array(bounds, pa.int32())
                ids = pa.array([f"{partition}-{n_bins + i}" for i in range(len(bounds) - 1)], pa.string())
                total = np.bincount(bins, sizes, len(bounds) - 1).astype(np.int64)
                n_bins += len(bounds) - 1
                columns = [ids, pa.array(total), *[pa.ListArray.from_arrays(offsets, x) for x in lists]]
                if tokens_col:
                    places, _ = expand((np.cumsum(size) - size)[doc[order]] + starts[order], sizes[order])
                    inside = pa.array(np.concatenate([[0], np.cumsum(total)]), pa.int32())
                    columns.append(pa.ListArray.from_arrays(inside, block.column("tokens").flatten().take(pa.array(places))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    # Dealt out in turn: each task gets a mixture, however many documents one source or one cluster has.
    n_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_tasks).mapInArrow(packed, schema)


def pack_texts(documents: DataFrame, ranks_path: str | None = None, capacity: int = 2048, cluster_col: str | None = None) -> DataFrame:
    """``pack`` of documents by the tokens of their texts, with the ``tokens`` of each sequence.

    ``cluster_col`` tells which documents are near copies; without it, exact copies
    are a cluster. ``ranks_path`` is a file of byte pair ranks, by default that for many
    languages in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    cluster = F.col(cluster_col) if cluster_col else F.xxhash64("text")
    rows = documents.select("doc_id", "source", cluster.alias("cluster"), "text")
    return pack(with_tokens(rows, ranks_path), capacity, tokens_col="tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``pack_texts`` of the table ``documents``."""
    return pack_texts(spark.read.parquet(f"{folder}/documents.parquet"))
