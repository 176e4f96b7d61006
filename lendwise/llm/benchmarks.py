"""Find documents that leak the items of a benchmark.

The items form an inverted index with BM25 weights, divided by the score of the
item's own text, so that 1 means all its words. Every passage of every document
is a query. As in block-max WAND, a passage whose words can't lift any item over
the threshold is passed over, and a block of items is scored only if the greatest
weights within it could reach the threshold. What is retrieved is verified by the
word sequences of both the question and the answer: a document that holds only one of them is no leak.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.text import (
    lower_ascii,
    owners,
    span_hashes,
    text_bytes,
    whole_windows,
    window_hashes,
    with_text_column,
    word_spans,
)
from lendwise.session import materialize

K1, B = 1.2, 0.75
BLOCK = 8  # items in a block
LEAST_SCORE = 0.6  # of the score of the item's own text
SHINGLE_WORDS = 5
LEAST_QUESTION = 0.8  # of the question's shingles
LEAST_ANSWER = 0.5  # of the answer's; a short one has few, and a changed word breaks several
INDEX_ITEMS = 1_000  # items in an index; a larger benchmark takes several passes
PASSAGES = 2_000  # passages that are scored at a time

LEAKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item", T.IntegerType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("question_overlap", T.DoubleType()),
            T.StructField("answer_overlap", T.DoubleType()),
        ]
    )
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of letters and digits, A-Z in lower case, and each text's first word."""
    data, offsets = text_bytes(texts)
    table = np.arange(256, dtype=np.uint8)
    table[[c for c in range(128) if not chr(c).isalnum()]] = 0x20
    data = lower_ascii(table[data])
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def _expanded(bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the ranges ``chosen`` of ``bounds``, with the index of their range in ``chosen``."""
    counts = bounds[chosen + 1] - bounds[chosen]
    source = np.repeat(np.arange(len(chosen)), counts)
    return np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[chosen][source], source


@dataclass(frozen=True)
class Collection:
    """What word weights and passages need to know of the whole benchmark."""

    items: int
    mean_words: float
    longest: int


class BenchmarkIndex:
    """Postings of up to INDEX_ITEMS items, in blocks with their greatest weights.

    ``spread`` tells in how many items of the whole benchmark each word stands, so an
    item's weights don't depend on the others in its index.
    """

    def __init__(self, texts: list[str], spread: dict[int, int], whole: Collection):
        words, first = _words(pa.array(texts, pa.string()))
        self.items = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        # The answer is what follows the last end of a sentence or line within the text.
        heads = [re.match(r"(?s)(.*[.?!\n])\s*\S", text or "") for text in texts]
        _, ends = _words(pa.array([m[1] if m else text for m, text in zip(heads, texts)], pa.string()))
        self.question_words = np.diff(ends)
        counts = [Counter(item.tolist()) for item in self.items]
        postings = []
        for k, c in enumerate(counts):
            if sum(c.values()) < SHINGLE_WORDS:
                continue  # too short to tell from ordinary text
            norm = K1 * (1 - B + B * sum(c.values()) / whole.mean_words)
            weights = {
                w: np.log(1 + (whole.items - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in c.items()
            }
            total = sum(weights.values())
            postings += [(w, k, x / total) for w, x in weights.items()]
        word = np.array([p[0] for p in postings], np.uint64)
        item = np.array([p[1] for p in postings], np.int64)
        weight = np.array([p[2] for p in postings])
        # Terms are numbered by their greatest weight, so a passage's sorted terms start with the weakest.
        known, term = np.unique(word, return_inverse=True)
        top = np.zeros(len(known))
        np.maximum.at(top, term, weight)
        order = np.argsort(top, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        self.known, self.numbers, self.top = known, number, top[order]
        order = np.lexsort((item, number[term]))
        term, self.item, self.weight = number[term][order], item[order], weight[order]
        self.bounds = np.searchsorted(term, np.arange(len(known) + 1))
        self.blocks = len(texts) // BLOCK + 1
        self.block_top = None  # made by the first task that needs it
        self.term = term
        self.item_keys = term * len(texts) + self.item
        self.longest = max(SHINGLE_WORDS, whole.longest)

    def _greatest_weights(self) -> np.ndarray:
        """Greatest weight of each term within each block of items."""
        if self.block_top is None:
            top = np.zeros(len(self.known) * self.blocks, np.float32)
            np.maximum.at(top, self.term * self.blocks + self.item // BLOCK, self.weight.astype(np.float32))
            self.block_top = top.reshape(len(self.known), self.blocks)
        return self.block_top

    def retrieve(self, passage: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, items and scores of at least LEAST_SCORE; ``passage`` tells where each word stands."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if not len(self.known):
            return found[0]
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        hit = self.known[at] == words
        pairs = np.unique(passage[hit] * len(self.known) + self.numbers[at[hit]])
        passage, terms = np.divmod(pairs, len(self.known))
        reach = np.bincount(passage, self.top[terms])
        able = reach[passage] >= LEAST_SCORE
        passage, terms = passage[able], terms[able]
        begins = np.flatnonzero(np.append(True, passage[1:] != passage[:-1])[: len(passage)])
        for part in range(0, len(begins), PASSAGES):
            own = begins[part : part + PASSAGES]
            end = begins[part + PASSAGES] if part + PASSAGES < len(begins) else len(passage)
            found.append(self._scored(passage[own], terms[own[0] : end], np.append(own, end) - own[0]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _scored(self, passage: np.ndarray, terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        reach = np.add.reduceat(self._greatest_weights()[terms], bounds[:-1], axis=0)
        asked, block = np.nonzero(reach >= LEAST_SCORE - 1e-4)
        asked = np.repeat(asked, BLOCK)
        item = (block[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        real = item < len(self.items)
        asked, item = asked[real], item[real]
        at, pair = _expanded(bounds, asked)
        wanted = terms[at] * len(self.items) + item[pair]
        place = np.minimum(np.searchsorted(self.item_keys, wanted), len(self.item_keys) - 1)
        weights = np.where(self.item_keys[place] == wanted, self.weight[place], 0.0)
        score = np.bincount(pair, weights, minlength=len(asked))
        good = score >= LEAST_SCORE
        return passage[asked[good]], item[good], score[good]

    def overlap(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Share of the question's and of the answer's shingles in a passage; without an answer, of all."""
        own = window_hashes(self.items[item], SHINGLE_WORDS)
        found = np.isin(own, window_hashes(words, SHINGLE_WORDS))
        question = max(1, self.question_words[item] - SHINGLE_WORDS + 1)
        answer = found[question:] if len(found) > question else found
        return float(found[:question].mean()), float(answer.mean())


def _leaks(index: BenchmarkIndex) -> Callable[[pa.Array], pa.Array]:
    def compute(texts: pa.Array) -> pa.Array:
        words, first = _words(texts)
        # Passages of twice the longest item begin at every multiple of its length, so one holds any copy whole.
        step = index.longest
        number = np.maximum(1, -(-np.diff(first) // step))
        base = np.append(0, np.cumsum(number))
        document = owners(first)
        place = np.arange(len(words)) - first[document]
        passage = base[document] + place // step
        again = place >= step
        asked, item, score = index.retrieve(
            np.concatenate([passage, passage[again] - 1]), np.concatenate([words, words[again]])
        )
        best: dict[tuple[int, int], dict] = {}
        for p, k, s in zip(asked.tolist(), item.tolist(), score.tolist()):
            d = int(np.searchsorted(base, p, side="right")) - 1
            begin = int(first[d] + (p - base[d]) * step)
            question, answer = index.overlap(k, words[begin : min(begin + 2 * step, int(first[d + 1]))])
            if question >= LEAST_QUESTION and answer >= LEAST_ANSWER and ((d, k) not in best or s > best[d, k]["score"]):
                best[d, k] = {
                    "item": k,
                    "first_word": begin - int(first[d]),
                    "score": s,
                    "question_overlap": question,
                    "answer_overlap": answer,
                }
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for (d, _), leak in sorted(best.items()):
            leaks[d].append(leak)
        kind = pa.struct(
            [("item", pa.int32()), ("first_word", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
        )
        return pa.array(leaks, pa.list_(kind))

    return compute


def _word_sets(texts: pa.Array) -> pa.Array:
    """Each text's distinct words, as hashes, and its number of words."""
    words, first = _words(texts)
    sets = [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
    kind = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(sets, kind), pa.array(np.diff(first), pa.int64())], ["words", "length"])


def _with_spread(items: DataFrame) -> tuple[DataFrame, Collection]:
    """Items with the number of items that hold each of their words, and figures of all items."""
    kind = T.StructType().add("words", T.ArrayType(T.LongType())).add("length", "long")
    items = items.withColumn("row", F.monotonically_increasing_id())
    items = materialize(with_text_column(items, "own", kind, _word_sets), "benchmark")
    count, mean, longest = items.agg(F.count("*"), F.avg("own.length"), F.max("own.length")).first()
    words = items.select("row", F.explode("own.words").alias("word"))
    spread = words.join(words.groupBy("word").agg(F.count("*").alias("items")), "word")
    known = spread.groupBy("row").agg(F.collect_list(F.struct("word", "items")).alias("words"))
    rows = items.join(known, "row", "left").select("id", "text", F.coalesce("words", F.array().cast("array<struct<word:long,items:long>>")).alias("words"))
    return rows, Collection(count, max(1.0, mean or 0.0), longest or 0)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Append array column ``leaks``: the benchmark items that each document holds.

    An item is held if 80% of the question's sequences of five words and half of the answer's
    stand in one passage; upper case and punctuation don't matter. A leak has the item's id, the first
    word of the passage, the relative BM25 score and the overlap of question and
    answer apart; the answer is the item's last sentence or line.

    Items with fewer than five words or a null text are never found; a null or
    empty document holds none. Repeated items are each reported. An input column
    named ``leaks`` is replaced. A benchmark is read in parts of bounded size.
    """
    items, whole = _with_spread(benchmark.select(F.col(item_column).alias("id"), F.col(item_text).alias("text")).where("text is not null"))
    parts = max(1, -(-whole.items // INDEX_ITEMS))
    found = docs.withColumn("leaks", F.array().cast(_named(benchmark, item_column)))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        rows.sort(key=lambda r: (str(r["id"]), r["text"]))
        if not rows:
            continue
        spread = {word % 2**64: n for r in rows for word, n in r["words"]}
        last = part == parts - 1
        name = "_part_leaks"
        found = with_text_column(found, name, LEAKS, _leaks(BenchmarkIndex([r["text"] for r in rows], spread, whole)), text, keep_text or not last)
        ids = F.lit([r["id"] for r in rows])
        named = F.transform(
            name,
            lambda x: F.struct(
                F.get(ids, x["item"]).alias(item_column),
                *[x[c].alias(c) for c in ("first_word", "score", "question_overlap", "answer_overlap")],
            ),
        )
        found = found.withColumn("leaks", F.concat("leaks", named)).drop(name)
    return found


def _named(benchmark: DataFrame, item_column: str) -> T.ArrayType:
    fields = [T.StructField(item_column, benchmark.schema[item_column].dataType), *LEAKS.elementType.fields[1:]]
    return T.ArrayType(T.StructType(fields))
