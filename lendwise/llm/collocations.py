"""Mine collocations: phrases whose words stand together more often than apart.

Texts are parsed into overlapping chunks that begin wherever a trigger word stands, so
equal passages give equal chunks wherever they occur. Each distinct chunk is kept
once with its frequency, and phrases are counted in the distinct chunks by that weight. A
chunk runs on into the next one far enough for the longest phrase, and owns the phrases that
begin before the next one.

A phrase is no more frequent than its parts, so longer phrases are looked for only where
the shorter ones may be frequent. Which ones may is kept in a bitmap of fixed size; a bit that
several share costs work but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.text import SLICE_BYTES, lower_ascii, mix, owners, slices, span_hashes, text_bytes, word_spans
from lendwise.session import materialize

# Longest phrase, in words.
LONGEST = 4

# One word in so many begins a chunk.
TRIGGER = 8

# Bytes that end a piece of text; no phrase goes across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"

# The bitmap of frequent words or pairs has two to this power of bits, 8 MB.
FILTER_BITS = 26


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of bytes as strings; they may overlap."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[places])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def _single_spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words, each followed by one space, and where each begins; the last place is the end."""
    sizes = ends - starts + 1
    places = np.append(0, np.cumsum(sizes))
    taken = np.arange(places[-1]) + np.repeat(starts - places[:-1], sizes)
    spaced = data[np.minimum(taken, len(data) - 1)]
    spaced[places[1:] - 1] = 0x20
    return spaced, places


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of every text with the number of words that each owns."""
    table = np.arange(256, dtype=np.uint8)
    table[list(BREAKS)] = 0x0A
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            data = table[lower_ascii(data)]
            starts, ends, first = word_spans(data, offsets)
            if not len(starts):
                continue
            document, breaks = owners(first), np.append(0, np.cumsum(data == 0x0A))[starts]
            new = np.append(True, (document[1:] != document[:-1]) | (breaks[1:] != breaks[:-1]))
            begins = np.flatnonzero(new | (span_hashes(data, starts, ends) % np.uint64(TRIGGER) == 0))
            after = np.append(begins[1:], len(starts))
            pieces = np.append(np.flatnonzero(new), len(starts))
            piece_end = pieces[np.searchsorted(pieces, begins, side="right")]
            words, places = _single_spaced(data, starts, ends)
            last = np.minimum(after + LONGEST - 1, piece_end)
            chunks = _spans(words, places[begins], places[last] - 1)
            columns = [part.column("lang").take(pa.array(document[begins])), chunks, pa.array((after - begins).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "own"])
    pa.default_memory_pool().release_unused()


class _Phrases:
    """Words and phrases that the chunks of a part of the dictionary own."""

    def __init__(self, part: pa.RecordBatch):
        self.data, offsets = text_bytes(part.column("chunk"))
        self.starts, self.ends, self.first = word_spans(self.data, offsets)
        self.chunk = owners(self.first)
        text, edges = text_bytes(part.column("lang"))
        langs = mix(span_hashes(text, edges[:-1], edges[1:]))  # else "en" in es would equal "es" in en
        self.words = span_hashes(self.data, self.starts, self.ends) ^ langs[self.chunk]
        self.owned = np.arange(len(self.starts)) - self.first[self.chunk] < part.column("own").to_numpy()[self.chunk]
        self.weights = part.column("copies").to_numpy()[self.chunk]

    def hashes(self, size: int) -> np.ndarray:
        """Hash of the phrase of ``size`` words from each word on; chunks' ends are ignored."""
        padded = np.append(self.words, np.zeros(size - 1, np.uint64))
        total = np.zeros(len(self.words), np.uint64)
        for k in range(size):
            total = mix(total + padded[k : k + len(self.words)])
        return total

    def whole(self, size: int) -> np.ndarray:
        """Whether a phrase of ``size`` words from each word on lies within its chunk."""
        return np.arange(len(self.starts)) + size <= self.first[self.chunk + 1]

    def frequent(self, size: int, bits: list[np.ndarray]) -> np.ndarray:
        """Words from which a phrase of ``size`` words begins whose parts may all be frequent."""
        found = self.whole(size)
        for length, known in enumerate(bits[:size], 1):
            place = self.hashes(length) >> np.uint64(64 - FILTER_BITS)
            inside = (known[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
            inside = np.append(inside, np.zeros(size, bool))
            for k in range(size - length + 1):
                found &= inside[k : k + len(found)]
        return found

    def counts(self, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases from the chosen words on: hash, one place and weighted count."""
        chosen = np.flatnonzero(chosen & self.owned)
        hashes, one, which = np.unique(self.hashes(size)[chosen], return_index=True, return_inverse=True)
        counts = np.zeros(len(hashes), np.int64)
        np.add.at(counts, which, self.weights[chosen])
        return hashes, chosen[one], counts


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts with about SLICE_BYTES each; the larger a part, the more phrases it counts at once."""
    parts, size = [], 0
    for batch in batches:
        for part in slices(batch, "chunk"):
            parts.append(part)
            size += part.nbytes
            if size >= SLICE_BYTES:
                yield pa.concat_batches(parts)
                parts, size = [], 0
    if parts:
        yield pa.concat_batches(parts)


def _over_parts(compute: Callable[[_Phrases, pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _gathered(batches):
            yield from compute(_Phrases(part), part)
        pa.default_memory_pool().release_unused()

    return run


def _frequent_bits(dictionary: DataFrame, size: int, bits: list[np.ndarray], min_count: int) -> np.ndarray:
    """Bitmap of the hashes of phrases of ``size`` words that occur at least ``min_count`` times."""

    def count(phrases: _Phrases, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, _, counts = phrases.counts(phrases.frequent(size, bits), size)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    counted = dictionary.mapInArrow(_over_parts(count), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    slots = (
        counted.where(F.col("n") >= min_count)
        .select(F.shiftright(place, 6).alias("slot"), F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63))").alias("bit"))
        .groupBy("slot")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return known


def _frequent_phrases(dictionary: DataFrame, bits: list[np.ndarray], min_count: int) -> DataFrame:
    """All words and phrases that occur at least ``min_count`` times, counted by their text."""

    def spell(phrases: _Phrases, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for size in range(1, LONGEST + 1):
            _, places, counts = phrases.counts(phrases.frequent(size, bits), size)
            texts = _spans(phrases.data, phrases.starts[places], phrases.ends[places + size - 1])
            columns = [part.column("lang").take(pa.array(phrases.chunk[places])), pa.array(np.full(len(places), size, np.int32)), texts, pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "f"])

    counted = dictionary.mapInArrow(_over_parts(spell), "lang string, size int, phrase string, f long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def chunk_dictionary(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """Distinct chunks of all texts of a language: ``lang``, ``chunk``, ``own`` words and ``copies``."""
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = texts.mapInArrow(_chunks, "lang string, chunk string, own int")
    return chunks.groupBy("lang", "chunk", "own").agg(F.count("*").alias("copies"))


def _part(first: str, count: str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {count}), ' ')")


def mine_collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how strongly they cohere.

    Phrases occur at least ``min_count`` times, in lower case (A-Z) and not across
    punctuation or lines. Cut in two, a phrase of count ``a`` has parts of counts ``l`` and
    ``r``; its ``score`` is the integer part of 2,000,000 a / (l + r) at the cut where it is lowest. A
    phrase gives way to a longer one around it that is at least 80% as frequent.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's number of words ``n``, and
    ``score``. A null language is ``und``; null and empty texts have no words, and an empty table gives no rows.
    """
    dictionary = materialize(chunk_dictionary(docs, lang, text), "phrase-chunks")
    bits: list[np.ndarray] = []
    for size in (1, 2):
        bits.append(_frequent_bits(dictionary, size, list(bits), min_count))
    known = materialize(_frequent_phrases(dictionary, bits, min_count), "phrases")
    candidates = known.where("size > 1").withColumnRenamed("f", "a")

    counts = known.select("lang", "phrase", "f")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", _part("1", "cut")).withColumn("right", _part("cut + 1", "size"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(19, 0)) * cast(2000000 as decimal(7, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    # Shorter candidates inside each candidate, with the count of the most frequent one around them.
    inner = candidates.where("size > 2").select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("begin"))
    around = inner.groupBy("lang", _part("begin", "length").alias("phrase")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        "around is null or cast(around as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * 80"
    )

    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("copies")).alias("n"))
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )
