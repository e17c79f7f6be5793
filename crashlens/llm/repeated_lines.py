"""Removal of passages that repeat across a corpus, by windows of three lines.

A line or two with many words are a window of their own. Gaps between
paragraphs, however wide, don't part a passage. Each window of consecutive lines is
hashed, the corpus-wide first occurrence of each repeated window is found, and
the lines covered by its other occurrences are removed. The first occurrence of any single line always stays: the window
that would remove it would occur earlier, and so would the line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import stored

#: Lines in a window.
WINDOW = 3

#: One or two lines are a window too if they have more words than this.
LONG_WORDS = 50


def n_words(line: Column) -> Column:
    """Number of words of a line without white space around it, parted by white space of any kind and length."""
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    # Only lines with other white space than single spaces are split.
    uneven = line.rlike(r"(?U)\s\s|[^\S ]")
    return F.when(line == "", 0).when(uneven, F.size(F.split(line, r"(?U)\s+"))).otherwise(spaces + 1)


def line_windows(lines: Column) -> Column:
    """Place of the first line (from 0), number of lines and 128-bit hash of each window of ``lines``.

    Any ``WINDOW`` lines with text in a row are a window, however many blank lines
    stand between them; fewer are one if they have over ``LONG_WORDS`` words. Two
    lines with text and a gap before, between or after them are a window of
    ``WINDOW`` lines too. White space around a line and the length of a gap are ignored.
    """
    trimmed = F.transform(lines, lambda line: F.regexp_replace(line, r"(?U)^\s+|\s+$", ""))
    placed = F.transform(trimmed, lambda line, i: F.struct(i.alias("place"), line.alias("text"), n_words(line).alias("n_words")))

    def windows(some: Column, width: int, counts: Callable[[list[Column]], Column]) -> Column:
        def parts(start: Column) -> list[Column]:
            return [F.get(some, start + i) for i in range(width)]

        def at(start: Column) -> Column:
            first, last, texts = parts(start)[0]["place"], parts(start)[-1]["place"], [part["text"] for part in parts(start)]
            return F.struct(
                first.alias("start"),
                (last - first + 1).alias("n_lines"),
                F.xxhash64(*texts).alias("hash"),
                F.xxhash64(F.lit("second"), *texts).alias("hash2"),
            )

        starts = F.when(F.size(some) >= width, F.sequence(F.lit(0), F.size(some) - width)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(starts, lambda start: counts(parts(start))), at)

    def is_long(parts: list[Column]) -> Column:
        return sum((part["n_words"] for part in parts), F.lit(0)) > LONG_WORDS

    def has_gap(parts: list[Column]) -> Column:
        return sum((F.least(part["n_words"], F.lit(1)) for part in parts), F.lit(0)) == WINDOW - 1

    def of_text(own: Column) -> Column:
        short = [windows(own, n, is_long) for n in range(1, WINDOW)]
        return F.concat(*short, windows(own, WINDOW, lambda parts: F.lit(True)))

    def all_windows(own: Column) -> Column:
        filled = F.filter(own, lambda line: line["n_words"] > 0)
        # Of each gap the first blank line alone.
        spaced = F.filter(own, lambda line, i: (line["n_words"] > 0) | (i == 0) | (F.get(own, i - 1)["n_words"] > 0))
        with_gap = F.transform(F.array(spaced), lambda some: windows(some, WINDOW, has_gap))
        return F.flatten(F.concat(F.transform(F.array(filled), of_text), with_gap))

    # Lists of one element bind their lines once for all windows.
    return F.flatten(F.transform(F.array(placed), all_windows))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``n_lines`` of each occurrence of a repeated window but its first.

    Occurrences are ordered by ``doc_id`` (nulls first), ``text_key`` (a hash of
    the text) and place. Rows alike in id and text count as one document.
    """
    windows = documents.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.explode(line_windows(F.split("text", "\n"))).alias("at")
    )
    windows = stored(windows.select("at.hash", "at.hash2", F.struct("doc_id", "text_key", "at.start").alias("place"), "at.n_lines"))
    counted = windows.groupBy("hash", "hash2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # Stored, so that the join deals out both sides anew and can split a window that very many documents hold.
    repeated = stored(counted.where("first != last").select("hash", "hash2", "first"))
    later = windows.join(repeated, ["hash", "hash2"]).where("place != first")
    return later.select("place.doc_id", "place.text_key", "place.start", "n_lines")


def without_places(lines: Column, covered: Column) -> Column:
    """``lines`` without those at the places ``covered`` (from 0, in any order)."""

    def kept(own: Column) -> Column:
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), covered), lambda i: F.get(own, i))

    return F.flatten(F.transform(F.array(lines), kept))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with passages of three lines or over 50 words kept at their first occurrence alone.

    ``text`` loses the removed lines, ``n_chars`` is counted anew where it is a
    column, and ``n_removed_lines`` is added. Every row stays, also if no text is
    left. A null text stays null.
    """
    found = repeated_windows(documents).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "n_lines")).alias("windows"))
    places = F.transform("windows", lambda at: F.sequence(at["start"], at["start"] + at["n_lines"] - 1))
    covered = found.select("doc_id", "text_key", F.array_distinct(F.flatten(places)).alias("covered"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    same = rows["id"].eqNullSafe(covered["doc_id"]) & (rows["key"] == covered["text_key"])
    lines = F.split("row.text", "\n")
    kept = F.when(F.col("covered").isNotNull(), without_places(lines, F.col("covered")))
    changed = rows.join(covered, same, "left").select("row", F.size(lines).alias("n_lines"), kept.alias("lines"))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join("lines", "\n"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(
        *[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns if name != "n_removed_lines"],
        F.coalesce(F.col("n_lines") - F.size("lines"), F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``without_repeated_lines`` of the table ``documents``."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
