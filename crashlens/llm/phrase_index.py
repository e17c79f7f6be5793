"""Positional inverted index of a corpus, and the search for benchmark text in it.

``build_index`` splits the corpus into segments. Each segment is one stored row
with its dictionary of terms, and for each term the ascending positions at which
it occurs. ``search`` takes the word windows of benchmark items, starts from the
postings of each window's rarest term in the segment, shifts them by the term's
offset in the window, and intersects them with the other terms' postings, from
rare to frequent. Segments are searched on their own, so nothing is shuffled and
a frequent term loads no single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.words import ALPHANUMERIC, split_words, text_slices
from crashlens.session import stored

#: Positions left free between two documents; a displaced term can't reach across.
GAP = 32

MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("exact", T.BooleanType()),
        ]
    )
)


def build_index(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_bytes: int = 1 << 19
) -> DataFrame:
    """Stored postings of all words of ``documents``, one row for each segment of about ``segment_bytes``.

    Every row of ``documents`` gets an entry of its own, also if its id repeats
    or is null. Null texts have no words. ``frequencies`` and ``positions`` hold
    32-bit integers, lowest byte first: as arrays, each of the many numbers of a
    segment would be copied and stored by itself.
    """
    id_type = documents.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("segment", T.StringType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("n_words", T.ArrayType(T.IntegerType())),
            T.StructField("terms", T.ArrayType(T.StringType())),
            T.StructField("frequencies", T.BinaryType()),
            T.StructField("positions", T.BinaryType()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, "text", segment_bytes)):
            words, owners = split_words(batch.column("text"), ALPHANUMERIC)
            coded = words.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(codes, kind="stable")
            positions = (np.arange(len(codes)) + GAP * owners)[order]
            columns = [
                [f"{partition}-{number}"],
                one_list(batch.column("id")),
                one_list(pa.array(np.bincount(owners, minlength=batch.num_rows), pa.int32())),
                one_list(coded.dictionary),
                packed(np.bincount(codes, minlength=len(coded.dictionary))),
                packed(positions),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *columns[1:]], names=schema.names)

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(segments, schema), row_group_mb=8)


def one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(numbers: np.ndarray) -> pa.Array:
    """A column of one row that holds all ``numbers`` as bytes; :func:`unpacked` reads them."""
    return pa.array([numbers.astype("<i4").tobytes()], pa.binary())


def unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<i4").astype(np.int64)


@dataclass
class Windows:
    """Distinct word windows of some benchmark items; short ones are filled up with -1."""

    terms: list[str]
    words: np.ndarray
    offsets: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], width: int) -> Windows:
        """``items``: pairs of id and text. An item of fewer than ``width`` words is one window."""
        words, owners = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        coded = words.dictionary_encode()
        codes, bounds = coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(owners, range(len(items) + 1))
        found: dict[tuple[int, ...], set[int]] = {}
        for item, (start, end) in enumerate(zip(bounds, bounds[1:])):
            for first in range(start, max(end - width, start) + 1 if end > start else start):
                found.setdefault(tuple(codes[first : min(first + width, end)].tolist()), set()).add(item)
        grid = np.full((len(found), width), -1, np.int64)
        for row, window in enumerate(found):
            grid[row, : len(window)] = window
        sizes = [len(owners) for owners in found.values()]
        return cls(
            coded.dictionary.to_pylist(),
            grid,
            np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
            np.array([item for owners in found.values() for item in sorted(owners)], np.int64),
            [None if key is None else str(key) for key, _ in items],
        )


def expand(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start on, and for each number the index of its start."""
    owners = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[owners], owners


def find_windows(
    windows: Windows, terms: pa.Array, frequencies: np.ndarray, positions: np.ndarray, slop: int, block: int = 1 << 21
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of the windows in one segment: window, position of its first word, whether all words are in place.

    With a ``slop`` a window also occurs where each word is at most so many
    places off. At most about ``block`` postings are expanded at a time.
    """
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    if not len(windows.words) or not len(terms):
        return nothing
    here = pc.index_in(pa.array(windows.terms, pa.string()), value_set=terms)
    here = np.append(pc.fill_null(here, -1).to_numpy(zero_copy_only=False), -1).astype(np.int64)
    firsts = np.cumsum(frequencies) - frequencies
    postings = (np.repeat(np.arange(len(terms)), frequencies) << 32) + positions
    filler = windows.words < 0
    rows = np.flatnonzero((filler | (here[windows.words] >= 0)).all(axis=1))
    local, filler = here[windows.words[rows]], filler[rows]
    counts = np.where(filler, np.iinfo(np.int64).max, frequencies[local])
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    least = np.take_along_axis(counts, by_rarity[:, :1], axis=1)[:, 0]
    groups = np.cumsum(least) // block
    out = []
    for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(groups)) + 1):
        at, window = expand(firsts[local[part, by_rarity[part, 0]]], least[part])
        shifts = np.arange(-slop, slop + 1)
        window = np.repeat(part[window], len(shifts))
        start = (positions[at][:, None] + shifts).ravel() - by_rarity[window, 0]
        exact = np.tile(shifts == 0, len(at))
        for rank in range(1, local.shape[1]):
            offset = by_rarity[window, rank]
            unused = filler[window, offset]
            wanted = (local[window, offset] << 32) + start + offset
            place = np.append(postings, np.iinfo(np.int64).max)
            same = unused | (place[np.searchsorted(postings, wanted)] == wanted)
            near = same if not slop else same | (place[np.searchsorted(postings, wanted - slop)] <= wanted + slop)
            window, start, exact = window[near], start[near], (exact & same)[near]
        out.append((rows[window], start, exact))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else nothing


def segment_matches(windows: Windows, row: dict[str, pa.Scalar], slop: int) -> pa.ListArray:
    """For each document of a segment the matched stretches of words, those of one item joined where they touch."""
    n_words = np.array(row["n_words"].values, np.int64)
    begins = np.cumsum(n_words) - n_words + GAP * np.arange(len(n_words))
    window, start, exact = find_windows(
        windows, row["terms"].values, unpacked(row["frequencies"]), unpacked(row["positions"]), slop
    )
    at, owner = expand(windows.offsets[window], np.diff(windows.offsets)[window])
    item, start, exact = windows.items[at], start[owner], exact[owner]
    end = start + (windows.words >= 0).sum(axis=1)[window][owner]
    # Displaced windows may begin before or end after their document's words.
    doc = np.searchsorted(begins, start + slop, side="right") - 1
    start, end = np.clip(start - begins[doc], 0, n_words[doc] - 1), end - begins[doc]
    end = np.clip(end, start + 1, n_words[doc])
    order = np.lexsort((start, exact, item, doc))
    doc, item, start, end, exact = (x[order] for x in (doc, item, start, end, exact))
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    ids = pa.array(windows.item_ids, pa.string()).take(pa.array(item[first]))
    runs = [ids, pa.array(start[first], pa.int32()), pa.array(end[last], pa.int32()), pa.array(exact[first])]
    bounds = np.searchsorted(doc[first], np.arange(len(n_words) + 1))
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(runs, ["item_id", "start", "end", "exact"])
    )


def search(
    index: DataFrame,
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    width: int = 13,
    slop: int = 2,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """One row for each indexed document: ``id``, ``n_words`` and ``matches``.

    A match is a stretch of the document's words, ``start`` to ``end`` (the end
    excluded), in which windows of ``width`` words of one benchmark item occur:
    word for word if ``exact``, else with each word up to ``slop`` places off (exact
    occurrences are among these too). The
    benchmark reaches the executors in blocks of about ``block_bytes`` of text,
    each in one pass over the index. Items without words match nothing.
    """
    if not 0 <= 2 * slop < GAP:
        raise ValueError(f"slop must be from 0 to {GAP // 2 - 1}")
    spark = index.sparkSession
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    schema = T.StructType(
        [
            T.StructField("segment", T.StringType()),
            T.StructField("place", T.IntegerType()),
            T.StructField("id", index.schema["ids"].dataType.elementType),
            T.StructField("n_words", T.IntegerType()),
            T.StructField("matches", MATCHES),
        ]
    )

    def searched(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(Windows.of([(r["id"], r["text"]) for r in rows], width))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in range(batch.num_rows):
                    row = {name: batch.column(name)[number] for name in batch.schema.names}
                    count = len(row["ids"])
                    columns = [
                        pa.array([row["segment"].as_py()] * count, pa.string()),
                        pa.array(np.arange(count), pa.int32()),
                        row["ids"].values,
                        row["n_words"].values,
                        segment_matches(windows.value, row, slop),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        found = index.mapInArrow(scan, schema)
        if blocks > 1:
            # Done with before the next block is prepared, so that the driver and the executors hold one at a time.
            found = stored(found)
            windows.unpersist()
        return found

    found = reduce(DataFrame.unionAll, map(searched, range(blocks)))
    if blocks > 1:
        matches = F.flatten(F.collect_list("matches")).alias("matches")
        found = found.groupBy("segment", "place").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), matches)
    return found.select("id", "n_words", "matches")


def covered_words(matches: Column) -> Column:
    """How many words lie in any of the stretches ``matches``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(so_far: Column, match: Column) -> Column:
        new = F.greatest(match["end"] - F.greatest(match["start"], so_far["end"]), F.lit(0))
        return F.struct(F.greatest(match["end"], so_far["end"]).alias("end"), (so_far["words"] + new).alias("words"))

    spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return F.aggregate(F.sort_array(spans), start, add, lambda so_far: so_far["words"])


def contaminated() -> Column:
    """Whether a twentieth or more of the words are hit."""
    return F.expr("n_hit > 0 and 20 * n_hit >= n_words")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The rows of ``documents`` of which less than a twentieth is text of ``benchmark``."""
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text")
    found = search(build_index(texts, "text_key"), benchmark, width=width, slop=0)
    hit = found.select("id", F.col("n_words"), covered_words(F.col("matches")).alias("n_hit")).where(contaminated())
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    return rows.join(hit.distinct(), F.col("key") == F.col("id"), "left_anti").select("row.*")


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 13, slop: int = 2) -> DataFrame:
    """Which documents hold text of the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside exact occurrences of
    windows), ``n_items`` and ``items_sha256`` (the items with such windows; the
    digest is of their sorted ids, comma-joined), ``contaminated`` (a twentieth
    of the words or more are hit) and ``n_near_items`` (items of which windows
    occur with displaced words only). One row for each row of ``documents``. Items
    whose id is null count for ``n_hit`` alone.
    """
    found = search(build_index(documents), benchmark, width=width, slop=slop)
    exact = F.filter("matches", lambda m: m["exact"])
    items = F.sort_array(F.array_distinct(F.array_compact(F.transform(exact, lambda m: m["item_id"]))))
    near = F.array_compact(F.transform("matches", lambda m: m["item_id"]))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        covered_words(exact).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.size(F.array_except(near, items)).cast("long").alias("n_near_items"),
    ).withColumn("contaminated", contaminated())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``contamination`` of the table ``documents`` by the table ``benchmark``."""
    return contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
