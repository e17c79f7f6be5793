"""Splitting Arrow columns of text into words, a column at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = bytes(range(256)).lower()

#: Lower-cases A-Z; words end at ASCII white space only.
SPACED = _LOWER
#: Lower-cases A-Z; words are runs of ASCII letters, ASCII digits and all other characters beyond ASCII.
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in _LOWER)
#: Lower-cases A-Z; words are runs of ASCII letters and all characters beyond ASCII.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in _LOWER)


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and for each word the index of its text.

    ``table`` maps every byte of the UTF-8 text; what it maps to white space
    separates words. Null and blank texts have no words.
    """
    texts, count = pc.fill_null(texts.cast(pa.string()), ""), len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: count + 1] if count else np.zeros(1, np.int32)
    # A slice of a batch shares the batch's bytes; only its own are copied.
    own = (data or pa.py_buffer(b""))[int(offsets[0]) : int(offsets[-1])].to_pybytes()
    texts = pa.Array.from_buffers(pa.string(), count, [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(own.translate(table))])
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words, owners = lists.flatten(), pc.list_parent_indices(lists)
    some = pc.not_equal(words, "")
    if not pc.all(some).as_py():
        words, owners = words.filter(some), owners.filter(some)
    return words, owners.to_numpy(zero_copy_only=False).astype(np.int64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that a slice holds about ``max_bytes`` of text, and one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
