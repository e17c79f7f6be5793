"""License notices in documents, also misspelt ones, by exact seeds and bounded-error matching.

A phrase that occurs with up to ``k`` edits contains at least one of ``k + 1``
pieces of it unchanged. The pieces are searched for as they are; around each hit
the phrase is then matched with at most ``k`` edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.words import ALPHANUMERIC, split_words, text_slices


class Notice(NamedTuple):
    """Lower-case words with single spaces that point to a license, found with up to ``edits`` characters changed."""

    phrase: str
    label: str
    edits: int


#: Phrases that name a license.
NAMES = [
    Notice("gnu general public license", "gpl", 2),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
]

#: Further names, and the first words of license texts.
NOTICES = [
    *NAMES,
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 0),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
]

FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("phrase", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("edits", T.IntegerType()),
        ]
    )
)


def seeds(notices: list[Notice]) -> dict[str, list[tuple[int, int]]]:
    """Pieces of the phrases, each with the numbers of its notices and its places in their phrases."""
    found = defaultdict(list)
    for number, (phrase, _, edits) in enumerate(notices):
        bounds = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(bounds, bounds[1:]):
            found[phrase[start:end]].append((number, start))
    return found


def occurrences(text: str, piece: str) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


@lru_cache(maxsize=1 << 16)
def best_match(phrase: str, edits: int, window: str) -> tuple[int, int, int] | None:
    """Start, end and number of edits of the whole words in ``window`` that come closest to ``phrase``."""
    # Equal passages are common, so that most windows have been seen before.
    pattern = rf"(?b)(?<=[ \n])(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}:[^\n]}}(?=[ \n])"
    found = regex.search(pattern, window)
    return found and (*found.span(), sum(found.fuzzy_counts))


def find_spans(text: str, notices: list[Notice]) -> list[tuple[int, int, int, int]]:
    """Number of the notice, start, end and edits of each place in ``text``.

    Words in ``text`` have one space between them, documents line breaks around them.
    """
    found = set()
    for piece, uses in seeds(notices).items():
        for at in occurrences(text, piece):
            for number, offset in uses:
                phrase, _, edits = notices[number]
                start, end = at - offset, at - offset + len(phrase)
                if start > 0 and text.startswith(phrase, start) and text[start - 1] in " \n" and text[end] in " \n":
                    found.add((number, start, end, 0))
                elif edits:
                    first = max(start - edits - 1, 0)
                    match = best_match(phrase, edits, text[first : end + edits + 1])
                    if match:
                        found.add((number, first + match[0], first + match[1], match[2]))
    return sorted(found)


def notices_in(texts: pa.Array, notices: list[Notice]) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and the places of ``notices`` in it."""
    words, owners = split_words(texts, ALPHANUMERIC)
    n_words = np.bincount(owners, minlength=len(texts))
    firsts = np.cumsum(n_words) - n_words
    lists = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(words)), pa.int32()), words)
    joined = "\n".join(["", *pc.binary_join(lists, " ").to_pylist(), ""])
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    # A text without words takes up its line break alone.
    starts = 1 + np.cumsum(sizes) - sizes + np.cumsum(n_words == 0)[owners]
    spans = np.array(find_spans(joined, notices), np.int64).reshape(-1, 4)
    number, first, last = spans[:, 0], np.searchsorted(starts, spans[:, 1]), np.searchsorted(starts, spans[:, 2])
    text = owners[first]
    order = np.lexsort((number, last, first))
    number, first, last, text, edits = (x[order] for x in (number, first, last, text, spans[:, 3]))
    columns = [
        pa.array([notice.phrase for notice in notices], pa.string()).take(pa.array(number)),
        pa.array([notice.label for notice in notices], pa.string()).take(pa.array(number)),
        *(pa.array(x, pa.int32()) for x in (first - firsts[text], last - firsts[text], edits)),
    ]
    bounds = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return n_words, pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, FOUND.elementType.names))


def find_notices(documents: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of each document.

    A notice has its ``phrase`` and ``label``, the words from ``start`` to ``end`` (from
    0, the end excluded) and the number of ``edits``. Places may overlap. Words are
    runs of letters, digits and characters beyond ASCII, in any case; null texts
    have none. One row for each row of ``documents``, repeated ids included.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("notices", FOUND)])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4 << 20):
            n_words, places = notices_in(batch.column("text"), notices)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), places], schema.names)

    return documents.select("doc_id", "text").mapInArrow(found, schema)


def license_labels(documents: DataFrame) -> DataFrame:
    """The licenses that each document names or quotes.

    ``n_base`` counts the places where one of ``NAMES`` stands word for word,
    ``first_word`` and ``last_word`` are the smallest and largest start of these,
    ``base_labels`` their labels. ``labels`` has those of all ``NOTICES``, misspelt
    ones included. ``score`` is the share of unchanged characters in the closest
    place, 0 without any.
    """

    def labels(places):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    names = [notice.phrase for notice in NAMES]
    exact = F.filter("notices", lambda place: (place["edits"] == 0) & place["phrase"].isin(names))
    starts = F.transform("exact", lambda place: place["start"].cast("long"))
    closeness = F.transform("notices", lambda place: 1 - place["edits"] / F.length(place["phrase"]))
    return find_notices(documents).withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """``license_labels`` of the table ``documents``."""
    return license_labels(spark.read.parquet(f"{folder}/documents.parquet"))
