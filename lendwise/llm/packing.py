"""Pack tokenized documents into training sequences, best fit decreasing.

Lengths are whole numbers up to the capacity, so pieces of one length are
interchangeable: the assignment is worked out on the number of pieces of each
length, which is a small table for a corpus of any size. A segment tree over
remaining capacities finds the tightest open sequence for a length. The result
maps ranges of pieces to ranges of sequences, and each piece finds its place by
its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.encoders import WORDS_BETWEEN_TASKS, WordEncoder, once_per_worker
from lendwise.llm.text import SMALL_SLICE_BYTES, slices
from lendwise.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class CapacityTree:
    """Which remaining capacities have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open capacity of at least ``least``."""
        node = least + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child: go up until there is something further right
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Assign ``counts[length]`` pieces of each length to sequences of ``capacity``.

    Returns ranges ``(length, first, end, sequence, per_sequence, offset)``: pieces
    ``first`` to ``end`` of that length fill sequences from ``sequence`` on,
    ``per_sequence`` in each, from ``offset`` on.
    """
    tree, bins, ranges, new = CapacityTree(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, (start, number) = capacity, (new, -(-left // (capacity // length)))
                new += number
            else:
                start, number = bins[room].pop()
                tree.mark(room, bool(bins[room]))
            # The tightest sequence stays the tightest until the length fits no more.
            each = room // length
            full = min(number, left // each)
            for used, held in ((full, each), (int(full < number and 0 < left - full * each), left - full * each)):
                if used:
                    ranges.append((length, rank, rank + used * held, start, held, capacity - room))
                    bins[room - held * length].append((start, used))
                    tree.mark(room - held * length, True)
                    rank, left = rank + used * held, left - used * held
                    start, number = start + used, number - used
            if number:
                bins[room].append((start, number))
                tree.mark(room, True)
    return ranges


def _pieces(tokenizer: str, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(f"words_{zlib.crc32(tokenizer.encode())}", lambda: WordEncoder(tokenizer))
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE_BYTES):
                ids, first = encoder.encode(part.column("text"), END_OF_DOCUMENT)
                number = -(-np.diff(first) // capacity)
                document = np.repeat(np.arange(part.num_rows), number)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(number) - number, number)
                begin = first[document] + piece * capacity
                end = np.minimum(begin + capacity, first[document + 1])
                length = end - begin
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), end.tolist())]
                columns = {
                    "id": part.column("id").take(pa.array(document)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * capacity, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                    "ids": pa.ListArray.from_arrays(
                        pa.array(np.append(begin, first[-1]), pa.int32()), pa.array(ids.view(np.int32))
                    ),
                    "task": pa.array(np.full(len(document), task), pa.int32()),
                    "rank": pa.array(rank, pa.int64()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
        encoder.forget_beyond(WORDS_BETWEEN_TASKS)
        pa.default_memory_pool().release_unused()

    return run


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize all documents and give each piece its place in a sequence.

    ``tokenizer_path`` names a word-level BPE file, by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``. A document's ids
    end with id 0; only a document longer than ``capacity`` is cut. A null or
    empty text is that one id. Repeated rows are packed each.

    Returns per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``ids``, ``sequence_id`` and ``offset`` in the sequence. Other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    pieces = materialize(
        rows.mapInArrow(
            _pieces(tokenizer, capacity),
            f"id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>, task int, rank long",
        ),
        "packing",
    )
    by_task = materialize(pieces.groupBy("task", "length").count(), "packing")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    ranges = docs.sparkSession.createDataFrame(
        best_fit_decreasing(counts, capacity),
        "length long, first long, end long, sequence long, per_sequence long, base long",
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    nth = F.col("rank") - F.col("first")
    # The ranges depend on the capacity, not on the number of documents.
    return (
        placed.join(F.broadcast(ranges), "length")
        .where("rank >= first and rank < end")
        .select(
            F.col("id").alias(id_column),
            "piece",
            "start",
            "length",
            "ids_crc32",
            "ids",
            (F.col("sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("base") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
