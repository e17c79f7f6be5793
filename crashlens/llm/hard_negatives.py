"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Closeness is the inner product of vectors of whole numbers. The rows are dealt
into segments of bounded size, and each block of anchors meets each segment in a
group of its own. There the threshold algorithm reads, for every dimension, the
rows in the order of that component, from the end that suits the sign of the
anchor's. Each row met is scored in full, until no row still unread can score as
high as the last of those wanted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import stored

#: Rows in a segment, and anchors in a block, on average.
SEGMENT_ROWS = 8192
BLOCK_ANCHORS = 1024

#: Rows of each sorted list read in the first round; each further round doubles the depth.
FIRST_DEPTH = 8

EVERYTHING = np.array([[-np.inf, np.inf]])


class SortedLists:
    """The rows of a matrix, in the order of each of its columns."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T

    def highest(self, anchor: np.ndarray, usable: np.ndarray, ranges: np.ndarray, k: int) -> list[np.ndarray]:
        """For each range of scores (both ends included) at least the ``k`` ``usable`` rows with the highest scores in it.

        Returns rows and scores as two rows of one array. Rows that tie with the
        ``k``-th are all there.
        """
        count = len(self.vectors)
        columns = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.int64)
        signed, order = anchor[columns], self.order[columns]
        order = np.where(signed[:, None] < 0, order, order[:, ::-1])
        scores, unread, depth = np.full(count, -np.inf), np.ones(count, bool), FIRST_DEPTH
        read = 0
        while True:
            depth = min(depth, count)
            met = np.zeros(count, bool)
            met[order[:, read:depth]] = True
            new = np.flatnonzero(met & unread)
            unread[new] = False
            scores[new] = np.where(usable[new], self.vectors[new] @ anchor, -np.inf)
            # No unread row scores more than the last rows read would together.
            threshold = signed @ self.vectors[order[:, depth - 1], columns]
            known = scores[scores > -np.inf]
            if depth == count or all(self.complete(known, low, high, k, threshold) for low, high in ranges):
                break
            read, depth = depth, 2 * depth
        chosen = []
        for low, high in ranges:
            rows = np.flatnonzero((scores >= low) & (scores <= high) & (scores > -np.inf))
            if len(rows) > k:
                rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
            chosen.append(np.stack([rows, scores[rows]]))
        return chosen

    @staticmethod
    def complete(known: np.ndarray, low: float, high: float, k: int, threshold: float) -> bool:
        """Whether no row that scores ``threshold`` or less can belong to the ``k`` highest in a range."""
        if threshold < low:
            return True
        inside = known[(known >= low) & (known <= high)]
        return len(inside) >= k and threshold < np.partition(inside, -k)[-k]


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label``, ``vector`` (components times ``scale``, rounded down) and ``size`` of the usable rows, stored."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("id is not null and label is not null and size(vector) > 0").where(F.coalesce(usable, F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    one = rows.select("id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    return stored(one.select("id", "row.label", "row.vector", F.size("row.vector").alias("size")))


def matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    """A column of lists of one length as an array of doubles, in which whole numbers up to 2**53 are exact."""
    return table.column(name).combine_chunks().flatten().to_numpy().astype(float).reshape(table.num_rows, -1)


def in_blocks(rows: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row once for each block of ``anchors``, and each anchor once for each segment of ``rows``."""
    n_segments = max(1, -(-rows.count() // SEGMENT_ROWS))
    n_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (
        rows.select("*", dealt(n_segments).alias("segment"), each(n_blocks).alias("block")),
        anchors.select("*", dealt(n_blocks).alias("block"), each(n_segments).alias("segment")),
    )


def first_in_order(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows for each of ``keys`` by falling ``score``, then by ``id``, numbered as ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def closest_of_label(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``id``, ``score`` and ``rank`` of the ``k`` other rows of each anchor's label that are closest to it."""

    def search(segment: pa.Table, anchors: pa.Table) -> list[list[np.ndarray]]:
        ids, labels, found = segment.column("id").to_numpy(), segment.column("label").to_numpy(), [[], [], []]
        vectors, anchor_ids = matrix(segment), anchors.column("id").to_numpy()
        wanted, anchor_vectors = anchors.column("label").to_numpy(), matrix(anchors)
        for label in np.intersect1d(wanted, labels):
            own = np.flatnonzero(labels == label)
            lists = SortedLists(vectors[own])
            for i in np.flatnonzero(wanted == label):
                ((places, scores),) = lists.highest(anchor_vectors[i], ids[own] != anchor_ids[i], EVERYTHING, k)
                for column, values in zip(found, (np.full(len(places), anchor_ids[i]), ids[own[places.astype(int)]], scores)):
                    column.append(values)
        return found

    found = together(rows, anchors, search, ["anchor_id", "id", "score"])
    return first_in_order(found, ["anchor_id"], k)


def closest_in_ranges(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """For each of the ``ranges`` of each anchor the ``k`` rows of other labels with the highest scores in it."""

    def search(segment: pa.Table, anchors: pa.Table) -> list[list[np.ndarray]]:
        ids, labels, found = segment.column("id").to_numpy(), segment.column("label").to_numpy(), [[], [], [], []]
        lists, vectors = SortedLists(matrix(segment)), matrix(anchors)
        for i, anchor in enumerate(anchors.select(["id", "label", "ranges"]).to_pylist()):
            ranges = np.array([(x["low"], x["high"]) for x in anchor["ranges"]], float)
            chosen = lists.highest(vectors[i], labels != anchor["label"], ranges, k)
            for positive, (places, scores) in zip(anchor["ranges"], chosen):
                keys = (np.full(len(places), x) for x in (anchor["id"], positive["id"]))
                for column, values in zip(found, (*keys, ids[places.astype(int)], scores)):
                    column.append(values)
        return found

    found = together(rows, anchors, search, ["anchor_id", "positive_id", "id", "score"])
    return first_in_order(found, ["anchor_id", "positive_id"], k)


def together(
    rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], list[list[np.ndarray]]], names: list[str]
) -> DataFrame:
    """The columns ``names`` that ``search`` finds in each segment of ``rows`` with each block of ``anchors`` of equally long vectors."""
    rows, anchors = in_blocks(rows, anchors)
    keys = ["segment", "block", "size"]

    def found(segment: pa.Table, anchors: pa.Table) -> pa.Table:
        columns = search(segment, anchors) if segment.num_rows and anchors.num_rows else [[] for _ in names]
        none = np.zeros(0, np.int64)
        return pa.table({name: np.concatenate([none, *parts]).astype(np.int64) for name, parts in zip(names, columns)})

    schema = ", ".join(f"{name} long" for name in names)
    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(found, schema)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``embeddings`` has ``id``, ``label`` (whole numbers) and ``vector``; ``is_anchor`` picks
    the anchors among them. Components are multiplied by ``scale`` and rounded down.
    The positives are the ``n_positives`` closest other rows of the anchor's label,
    the negatives the ``n_negatives`` closest of other labels that score from ``least``
    to ``most`` percent of the positive. Ties go to the smaller id. Fewer are
    returned where there are fewer.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without id, label or components take no part, nor do those with
    a component that is null or not finite. Of several rows with one id that of the
    smallest label and vector counts. Only vectors of one length are compared.
    """
    rows = whole_vectors(embeddings, scale)
    anchors = rows.where(is_anchor)
    positives = stored(closest_of_label(rows, anchors, n_positives))
    low, high = F.ceil(F.col("score") * least / 100), F.floor(F.col("score") * most / 100)
    ranges = positives.select("anchor_id", F.struct("id", low.alias("low"), high.alias("high")).alias("range")).where("range.low <= range.high")
    ranges = ranges.groupBy("anchor_id").agg(F.collect_list("range").alias("ranges"))
    negatives = closest_in_ranges(rows, stored(anchors.join(ranges, anchors["id"] == ranges["anchor_id"]).drop("anchor_id")), n_negatives)
    scores = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
