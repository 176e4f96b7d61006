"""Remove long word sequences that occur earlier in the corpus.

A run of ``window`` words that occurs twice holds, at either place, a whole
block of ``window // 2`` words that starts at a multiple of the block's length.
So the non-overlapping blocks of all documents are indexed and every rolling
window of that length probes them. Only around blocks with a hit are runs of
``window`` words compared, which extends the hits to maximal exact repeats.

Places travel to the hash buckets and back to their documents in packed arrays. A task first settles what
it can within its own texts and sends each hash once, so that a passage found
in a third of all documents doesn't swamp the bucket of its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.text import (
    joined_words,
    mix,
    owners,
    slices,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
    word_spans,
)

# A null document id comes before all others.
NULL_ID = -(1 << 63)

# A task gathers texts until each hash bucket gets this many hashes on average, so that rows don't get
# shorter and more numerous as buckets are added, but holds no more than the second number.
ROW_HASHES = 256
MOST_HASHES = 1 << 24

SENT = "bucket int, settled boolean, hashes binary, checks binary, ids binary, row_keys binary, sizes binary, starts binary"


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side: the high ones are mostly zero and compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, len(data) // width)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


class Places:
    """Hashes of word windows and where they start: document id, row key, word."""

    def __init__(self, hashes, checks, ids, row_keys, starts):
        self.hashes, self.checks, self.ids, self.row_keys, self.starts = hashes, checks, ids, row_keys, starts

    def __getitem__(self, chosen) -> Places:
        return Places(*(x[chosen] for x in (self.hashes, self.checks, self.ids, self.row_keys, self.starts)))

    @staticmethod
    def joined(parts: Sequence[Places]) -> Places:
        columns = zip(*((p.hashes, p.checks, p.ids, p.row_keys, p.starts) for p in parts))
        return Places(*(np.concatenate(c) for c in columns))

    def row(self, bucket: int, settled: bool) -> tuple:
        """A row to send, for places in the order of their documents."""
        new = np.append(True, self.row_keys[1:] != self.row_keys[:-1])[: len(self.starts)]
        runs = np.flatnonzero(new)
        steps = np.diff(self.starts, prepend=0)
        steps[runs] = self.starts[runs]
        sizes = np.diff(np.append(runs, len(self.starts)))
        hashes = (np.zeros(0, np.uint32), np.zeros(0, np.uint32)) if settled else (self.hashes, self.checks)
        parts = (*hashes, self.ids[runs], self.row_keys[runs], sizes.astype(np.uint32), steps.astype(np.int32))
        return (bucket, settled, *map(_packed, parts))

    @staticmethod
    def of_rows(table: pa.Table, hash_kind: type, check_kind: type) -> Places:
        kinds = {"hashes": hash_kind, "checks": check_kind, "ids": np.int64, "row_keys": np.int64, "sizes": np.uint32, "starts": np.int32}
        read = {
            name: np.concatenate([np.zeros(0, kind), *(_unpacked(x, kind) for x in table[name].to_pylist())])
            for name, kind in kinds.items()
        }
        sizes = read["sizes"].astype(np.int64)
        sums = np.cumsum(read["starts"], dtype=np.int64)
        runs = np.append(0, np.cumsum(sizes))[:-1]
        before = sums[runs] - read["starts"][runs] if len(runs) else sums
        starts = sums - np.repeat(before, sizes)
        return Places(read["hashes"], read["checks"], np.repeat(read["ids"], sizes), np.repeat(read["row_keys"], sizes), starts)


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's bucket, a range of hashes, and 32 bits for its place within the range."""
    low = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)
    scaled = (hashes >> np.uint64(32)) * np.uint64(buckets) + low
    return (scaled >> np.uint64(32)).astype(np.uint32), scaled.astype(np.uint32)


def _rows_sent(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in SENT.split(", ")]
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 6]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _gathered(parts: Iterator[tuple[np.ndarray, Places, Places]], buckets: int) -> Iterator[tuple[np.ndarray, Places, Places]]:
    """What successive texts send (probes, places, settled places), joined into fewer and larger parts."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0]) + len(part[1].starts)
        if size >= min(ROW_HASHES * buckets, MOST_HASHES):
            whole, held, size = _joined(held), [], 0
            yield whole
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, Places, Places]]) -> tuple[np.ndarray, Places, Places]:
    probes, places, settled = zip(*held)
    return np.concatenate(probes), Places.joined(places), Places.joined(settled)


def _by_bucket(bucket: np.ndarray) -> dict[int, slice]:
    """Where each bucket's items lie among sorted bucket numbers."""
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    return {int(bucket[a]): slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))}


def _settled_row(settled: Places, buckets: int) -> list[tuple]:
    """What is settled goes along to any bucket; documents differ in theirs."""
    return [settled.row(int(settled.row_keys[0]) % buckets, True)] if len(settled.starts) else []


def _found(row_keys: np.ndarray, starts: np.ndarray, parts: int) -> pa.Table:
    """Places found in the hash buckets, in one row for each part of the documents."""
    part = (row_keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((starts, row_keys, part))
    none = np.zeros(len(order), np.int64)
    places = Places(none, none, none, row_keys[order], starts[order])
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return pa.Table.from_batches(
        [_rows_sent([places[a:b].row(k, True) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a])]
    )


def _starts_by_row(table: pa.Table) -> pa.Table:
    """The places found in each document."""
    places = Places.of_rows(table, np.uint32, np.uint32)
    order = np.argsort(places.row_keys, kind="stable")
    row_keys, starts = places.row_keys[order], places.starts[order]
    cuts = np.flatnonzero(np.append(True, row_keys[1:] != row_keys[:-1])[: len(order)])
    lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(order)), pa.int32()), pa.array(starts, pa.int32()))
    return pa.table({"row_key": pa.array(row_keys[cuts], pa.int64()), "starts": lists})


def _later_places(places: Places) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first place of each window, and of all places after it."""
    order = np.lexsort((places.starts, places.row_keys, places.ids, places.checks, places.hashes))
    p = places[order]
    new = np.append(True, (p.hashes[1:] != p.hashes[:-1]) | (p.checks[1:] != p.checks[:-1]))[: len(order)]
    lead = np.flatnonzero(new)[np.cumsum(new) - 1]
    same = (p.row_keys == p.row_keys[lead]) & (p.ids == p.ids[lead]) & (p.starts == p.starts[lead])
    return order[new], order[~same]


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(part.column("text"))
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def _places(part: pa.RecordBatch, window: np.ndarray, first: np.ndarray, hashes: np.ndarray, checks: np.ndarray) -> Places:
    document = owners(first)[window]
    ids = part.column("id").to_numpy(zero_copy_only=False)[document]
    row_keys = part.column("row_key").to_numpy(zero_copy_only=False)[document]
    return Places(hashes, checks, ids, row_keys, window - first[document])


def _probe_blocks(block: int, buckets: int) -> Callable:
    """Send the hash of every rolling window, and where it is a whole block also its place."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Places, Places]]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = _words(part)
                window = whole_windows(first, block)
                hashes = window_hashes(words, block)[window]
                places = _places(part, window, first, hashes, np.zeros(len(hashes), np.uint8))
                order = np.argsort(hashes)
                hashes = hashes[order]
                cuts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(order)])
                count = np.diff(np.append(cuts, len(order)))
                aligned = places.starts[order] % block == 0
                twice = np.repeat(count > 1, count)  # settled within these texts
                probe = count > 1
                probe |= ~aligned[cuts]
                yield hashes[cuts][probe], places[np.sort(order[aligned & ~twice])], places[np.sort(order[aligned & twice])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes, anchors, settled in _gathered(found(batches), buckets):
            bucket, probes = _dealt(np.sort(probes), buckets)
            probed = _by_bucket(bucket)
            bucket, anchors.checks = _dealt(anchors.hashes, buckets)
            order = np.argsort(bucket, kind="stable")
            anchored = _by_bucket(bucket[order])
            rows = []
            for k in sorted(probed.keys() | anchored.keys()):
                row = anchors[order[anchored.get(k, slice(0))]].row(k, False)
                rows.append((*row[:2], _packed(probes[probed.get(k, slice(0))]), *row[3:]))
            yield _rows_sent(rows + _settled_row(settled, buckets))

    return run


def _match_blocks(table: pa.Table, parts: int) -> pa.Table:
    """Blocks whose words any other window has too."""
    settled = table["settled"].to_numpy()
    known = Places.of_rows(table.filter(pa.array(settled)), np.uint32, np.uint32)
    table = table.filter(pa.array(~settled))
    probes = [_unpacked(x, np.uint32) for x in table["hashes"].to_pylist()]
    blocks = Places.of_rows(table.drop_columns(["hashes"]).append_column("hashes", table["checks"]), np.uint32, np.uint32)
    seen = np.sort(np.concatenate([blocks.hashes, *probes]))
    order = np.argsort(blocks.hashes)
    own = blocks.hashes[order]
    hit = order[np.searchsorted(seen, own, side="right") - np.searchsorted(seen, own) > 1]
    return _found(
        np.concatenate([known.row_keys, blocks.row_keys[hit]]), np.concatenate([known.starts, blocks.starts[hit]]), parts
    )


def _extend_hits(window: int, block: int, buckets: int) -> Callable:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Places, Places]]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = _words(part)
                hit = np.zeros(first[-1] + window, bool)
                hits = part.column("starts")
                document = np.repeat(np.arange(len(hits)), hits.value_lengths().fill_null(0).to_numpy())
                hit[hits.flatten().to_numpy(zero_copy_only=False) + first[document]] = True
                # A repeat holds the next whole block, and if it starts with one the block after it too.
                starts = whole_windows(first, window)
                into = (starts - first[owners(first)[starts]]) % block
                starts = starts[hit[starts + (block - into) % block] & (hit[starts + block] | (into > 0))]
                hashes = window_hashes(words, window)[starts]
                checks = (window_hashes(words, window, 1)[starts] >> np.uint64(32)).astype(np.uint32)
                places = _places(part, starts, first, hashes, checks)
                lead, later = _later_places(places)
                yield hashes[:0], places[np.sort(lead)], places[np.sort(later)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, places, settled in _gathered(found(batches), buckets):
            bucket, _ = _dealt(places.hashes, buckets)
            order = np.argsort(bucket, kind="stable")
            rows = [places[order[own]].row(k, False) for k, own in _by_bucket(bucket[order]).items()]
            yield _rows_sent(rows + _settled_row(settled, buckets))

    return run


def _match_windows(table: pa.Table, parts: int) -> pa.Table:
    """Windows whose words start earlier too."""
    settled = table["settled"].to_numpy()
    known = Places.of_rows(table.filter(pa.array(settled)), np.uint64, np.uint32)
    places = Places.of_rows(table.filter(pa.array(~settled)), np.uint64, np.uint32)
    _, later = _later_places(places)
    return _found(
        np.concatenate([known.row_keys, places.row_keys[later]]),
        np.concatenate([known.starts, places.starts[later]]),
        parts,
    )


def _without_repeats(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                spans = word_spans(data, offsets)
                first = spans[2]
                change = np.zeros(first[-1] + 1, np.int64)
                found = part.column("starts")
                document = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
                found = found.flatten().to_numpy(zero_copy_only=False) + first[document]
                np.add.at(change, found, 1)
                np.add.at(change, found + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                document = owners(first)
                fresh = np.append(True, document[1:] != document[:-1])[: len(gone)]
                begins = np.flatnonzero(gone & (fresh | ~np.append(False, gone[:-1])[: len(gone)]))
                closes = np.append(fresh[1:], True)[: len(gone)]
                stops = np.flatnonzero(gone & (closes | ~np.append(gone[1:], False)[: len(gone)])) + 1
                local = first[document[begins]]
                repeats = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(begins, first), pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(begins - local, pa.int32()), pa.array(stops - local, pa.int32())],
                        ["first_word", "end_word"],
                    ),
                )
                counts = np.append(0, np.cumsum(gone))[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("original_id"),
                        pa.array(np.diff(first), pa.int64()),
                        pa.array(np.diff(counts), pa.int64()),
                        repeats,
                        joined_words(data, offsets, spans, ~gone),
                    ],
                    names=["id", "n_words", "n_removed", "repeats", "kept_text"],
                )

    return run


def drop_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 20
) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same
    document; runs are judged on the texts as given. Words are runs of
    characters other than ASCII white space. Returns one row per document:
    the id column, ``n_words``, ``n_removed``, ``repeats`` (the removed spans of
    words) and ``kept_text`` (the other words, joined by one space).

    A null text has no words and a null id comes first. Rows that repeat both
    id and text count as one document, so neither loses words to the other;
    rows that share only the id are ordered by a hash of their text. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * parts
    block = window // 2
    rows = docs.select(
        F.col(id_column).alias("original_id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID)).alias("id"),
        F.xxhash64(F.col(id_column), F.col(text)).alias("row_key"),
        F.col(text).alias("text"),
    )

    def starts_found(sent: DataFrame, match: Callable[[pa.Table, int], pa.Table]) -> DataFrame:
        found = sent.groupBy("bucket").applyInArrow(lambda table: match(table, parts), SENT)
        return found.groupBy("bucket").applyInArrow(_starts_by_row, "row_key long, starts array<int>")

    hits = starts_found(rows.select("id", "row_key", "text").mapInArrow(_probe_blocks(block, buckets), SENT), _match_blocks)
    repeats = starts_found(
        rows.join(hits, "row_key", "left").mapInArrow(_extend_hits(window, block, buckets), SENT), _match_windows
    )
    kind = docs.schema[id_column].dataType.simpleString()
    return (
        rows.join(repeats, "row_key", "left")
        .mapInArrow(
            _without_repeats(window),
            f"id {kind}, n_words long, n_removed long, repeats array<struct<first_word: int, end_word: int>>, kept_text string",
        )
        .withColumnRenamed("id", id_column)
    )
