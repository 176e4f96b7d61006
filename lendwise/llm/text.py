"""Vectorised access to words, lines and their hashes in Arrow text columns.

Texts are handled as one byte buffer with document offsets, so that the cost
of a document is a few array operations, not a Python call for each word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

# A task works on this many bytes of text at a time, or on one longer document.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 14

# Where nothing is gained by more texts at a time, smaller parts take less memory.
SMALL_SLICE_BYTES = 1 << 20

# Odd multipliers of the polynomial hashes; a seed picks one and its byte values.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each begins; a null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def is_space(data: np.ndarray) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(SPACE_BYTES)] = True
    return table[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the index of each document's first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_space(data)
    begins = inside[1:] & ~inside[:-1]
    edges = offsets[1:-1]  # a word ends with its document
    begins[edges] = inside[edges + 1]
    starts = np.flatnonzero(begins)
    stops = inside[:-1] & ~inside[1:]
    stops[edges] |= inside[edges]
    ends = np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each line (without its line feed), and each document's first line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    document = np.concatenate(
        [np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1]
    )
    order = np.lexsort((starts, document))
    starts, document = starts[order], document[order]
    last = np.append(document[1:] != document[:-1], True)[: len(starts)]
    ends = np.where(last, offsets[document + 1], np.append(starts[1:], 0)[: len(starts)] - 1)
    return starts, ends, np.searchsorted(document, np.arange(len(offsets)))


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each boundary in ``first`` to the next."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the document whose range in ``first`` holds it."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte span, alike wherever the span lies."""
    base = MULTIPLIERS[seed]
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    powers = np.full(len(data) + 1, base, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:-1], out=sums[1:])
    inverse = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """64-bit hash of every run of ``size`` words, documents' borders ignored."""
    count = max(0, len(words) - size + 1)
    sums = np.zeros(count, np.uint64)
    for k in range(size):
        sums *= np.uint64(MULTIPLIERS[seed])
        sums += words[k : k + count]
    return mix(sums)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Start of every run of ``size`` words that lies within one document."""
    if not first[-1]:
        return np.zeros(0, np.int64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= size)


def joined_words(
    data: np.ndarray,
    offsets: np.ndarray,
    spans: tuple[np.ndarray, np.ndarray, np.ndarray],
    keep: np.ndarray,
) -> pa.Array:
    """Each document's kept words, joined by one space."""
    starts, ends, first = spans
    kept = np.flatnonzero(keep)
    document = owners(first)[kept]
    follows = np.append(document[1:] == document[:-1], False)[: len(kept)]
    change = np.zeros(len(data) + 2, np.int8)
    change[starts[kept]] = 1
    change[ends[kept] + follows] -= 1
    chosen = np.cumsum(change, dtype=np.int8)[: len(data)].astype(bool)
    spaced = data.copy()
    spaced[ends[kept[follows]]] = 0x20
    lengths = np.append(0, np.cumsum(chosen))[offsets]
    buffers = [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(spaced[chosen])]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text and at most SLICE_ROWS rows each."""
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(at + 1, end), at + SLICE_ROWS)
        yield batch.slice(at, end - at)
        at = end


def with_text_column(
    docs: DataFrame,
    name: str,
    kind: T.DataType,
    compute: Callable[[pa.Array], pa.Array],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Append column ``name``, computed from whole texts; a column of that name is replaced."""
    kept = [
        c for c in docs.columns if c.lower() != name.lower() and (keep_text or c.lower() != text.lower())
    ]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SMALL_SLICE_BYTES):
                columns = [part.column(c) for c in kept] + [compute(part.column(text))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, name])
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)
