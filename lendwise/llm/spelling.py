"""Group spelling variants: words of a vocabulary that one character tells apart.

Two such words agree in the first or in the last half of the shorter one. Words that
share a half are brought together and indexed by their sorted suffixes, read forwards
for the first half and backwards for the last. The index then matches a word's half
exactly and extends it across the other half with one error. A word's regular form
is its variant that is far more common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import materialize

# Words that share a half are split further if there are more of them than this.
GROUP_WORDS = 50_000

# Rows that a task indexes at a time, about, and words that it searches for at a time.
BUCKET_ROWS = 60_000
SEARCHES = 10_000


class Words:
    """Words as numbers from 1 for their letters, one word after the other."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.letters, self.lengths, self.starts = letters, lengths, np.cumsum(lengths) - lengths

    def letter(self, words: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """Letter ``at`` of each word, 0 at its end."""
        place = np.minimum(self.starts[words] + at, len(self.letters) - 1)
        return np.where(at < self.lengths[words], self.letters[place], 0)

    def backwards(self) -> Words:
        ends = np.repeat(2 * self.starts + self.lengths - 1, self.lengths)
        return Words(self.letters[ends - np.arange(len(self.letters))], self.lengths)

    def common_start(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of letters at which each pair of words agrees from the start."""
        same, going, at = np.zeros(len(a), np.int64), np.arange(len(a)), 0
        while len(going):
            own = self.letter(a[going], at)
            going = going[(own > 0) & (own == self.letter(b[going], at))]
            same[going] += 1
            at += 1
        return same


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, each read up to its delimiter 0; equal ones by place."""
    size, places = len(text), np.arange(len(text))
    ends = np.flatnonzero(text == 0)
    left = ends[np.searchsorted(ends, places)] - places
    bits = max(1, int(text.max()).bit_length())
    span, rank = 62 // bits, np.zeros(size, np.int64)
    for k in range(span):
        rank = (rank << bits) | np.where(left >= k, text[np.minimum(places + k, size - 1)], 0)
    while True:
        order = np.argsort(rank, kind="stable")
        if span > left.max():
            return order
        rank[order] = np.cumsum(np.append(False, rank[order[1:]] != rank[order[:-1]]))
        rank = rank * size + np.where(left >= span, rank[np.minimum(places + span, size - 1)], 0)
        span *= 2


class WordIndex:
    """Finds words by how they begin, as intervals of the sorted suffixes of the reversed words."""

    def __init__(self, words: Words):
        self.words = words
        word = np.repeat(np.arange(len(words.lengths)), words.lengths)
        text = np.zeros(len(words.letters) + len(words.lengths) + 1, np.int64)
        # Word k follows delimiter k, its last letter first, and ends at delimiter k + 1.
        text[np.arange(len(words.letters)) + word + 1] = words.backwards().letters
        self.delimiters = np.flatnonzero(text == 0)
        self.order = suffix_order(text)
        self.before = text[self.order - 1]
        rows = np.argsort(self.before, kind="stable")
        self.keys = self.before[rows] * len(text) + rows

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of what is held in ``low`` to ``high``, followed by ``letter``."""
        shift = letter * len(self.before)
        return np.searchsorted(self.keys, shift + low), np.searchsorted(self.keys, shift + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that extends each interval: the interval's index, the letter and the new interval."""
        lows, one, which = np.unique(low, return_index=True, return_inverse=True)
        highs = high[one]
        owner = np.repeat(np.arange(len(lows)), highs - lows)
        rows = np.arange(len(owner)) + np.repeat(highs - np.cumsum(highs - lows), highs - lows)
        base = int(self.before.max()) + 1
        owner, letter = np.divmod(np.unique(owner * base + self.before[rows]), base)
        owner, letter = owner[letter > 0], letter[letter > 0]
        new_low, new_high = self.extend(letter, lows[owner], highs[owner])
        begin = np.searchsorted(owner, np.arange(len(lows) + 1))
        count = np.diff(begin)[which]
        source = np.repeat(np.arange(len(low)), count)
        branch = np.arange(len(source)) + np.repeat(begin[which] + count - np.cumsum(count), count)
        return source, letter[branch], new_low[branch], new_high[branch]

    def complete(self, asked, who, at, low, high) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a search and the word that goes on from its interval as ``asked`` does from ``at``."""
        found = [(who[:0], who[:0])]
        while len(who):
            letter = self.words.letter(asked[who], at)
            low, high = self.extend(letter, low, high)
            keep = high > low
            ended = keep & (letter == 0)
            # The key of a row that follows a delimiter is the row itself.
            found.append((who[ended], np.searchsorted(self.delimiters, self.order[self.keys[low[ended]]]) - 1))
            keep &= letter > 0
            who, at, low, high = who[keep], at[keep] + 1, low[keep], high[keep]
        return tuple(map(np.concatenate, zip(*found)))

    def one_error(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a search and a word with one letter replaced or added after the first ``exact`` ones."""
        found, at, who = [(asked[:0], asked[:0])], 0, np.arange(len(asked))
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.delimiters))
        while len(who):
            own = self.words.letter(asked[who], at)
            split = np.flatnonzero(exact[who] <= at)
            source, letter, new_low, new_high = self.branches(low[split], high[split])
            source = split[source]
            other = letter != own[source]
            source, new_low, new_high = source[other], new_low[other], new_high[other]
            inside = own[source] > 0  # at the end of a word, a letter can only be added
            starts = [np.append(a, a[inside]) for a in (who[source], new_low, new_high)]
            found.append(self.complete(asked, starts[0], np.repeat([at, at + 1], [len(source), inside.sum()]), *starts[1:]))
            low, high = self.extend(own, low, high)
            keep = (own > 0) & (high - low > 1)  # else no other word begins like this one
            who, low, high, at = who[keep], low[keep], high[keep], at + 1
        return tuple(map(np.concatenate, zip(*found)))


def _search(table: pa.Table) -> pa.Table:
    """Pairs of near words in a bucket, in both directions, with the near word's count."""
    table = table.sort_by("word")
    texts, place = np.unique(np.array(table["word"].to_pylist(), object), return_inverse=True)
    counts = np.zeros(len(texts), np.int64)
    counts[place] = table["n"].to_numpy()
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.unique(points, return_inverse=True)[1].astype(np.int64) + 1
    words = Words(letters, np.array([len(t) for t in texts], np.int64))
    backwards = table["backwards"][0].as_py()
    index = WordIndex(words.backwards() if backwards else words)
    asking = np.flatnonzero(table["asks"].to_numpy())
    asked, first, last = place[asking], table["first"].to_numpy()[asking], table["last"].to_numpy()[asking]
    exact = words.lengths[asked] - last if backwards else first
    pairs = []
    for k in range(0, len(asked), SEARCHES):
        who, other = index.one_error(asked[k : k + SEARCHES], exact[k : k + SEARCHES])
        same = words.common_start(asked[who + k], other)
        own = (first[who + k] <= same) & (same < last[who + k])  # else another half finds the pair
        pairs.append((asked[who + k][own], other[own]))
    word, near = map(np.concatenate, zip(*pairs)) if pairs else (place[:0], place[:0])
    longer = words.lengths[near] > words.lengths[word]  # words of one length find each other
    word, near = np.append(word, near[longer]), np.append(near, word[longer])
    columns = [pa.array(texts[word], pa.string()), pa.array(texts[near], pa.string()), pa.array(counts[near])]
    return pa.table(columns, names=["word", "near", "near_n"])


def _halves(vocabulary: DataFrame) -> DataFrame:
    """Each word with the parts that it must share with a near word.

    ``shorter`` is the length of the shorter word of a pair, and the first letter at which
    both differ lies from ``first`` up to ``last``; what stands before and after is
    shared. A word ``asks`` for words of its length or longer ones.
    """
    roles = "stack(2, char_length(word), true, char_length(word) - 1, false) as (shorter, asks)"
    windows = "stack(2, 0L, shorter div 2, shorter div 2, shorter + 1L) as (first, last)"
    rows = vocabulary.selectExpr("word", "n", roles).where("shorter > 0")
    return rows.selectExpr("*", windows).where("first < last")


def _keyed(rows: DataFrame) -> DataFrame:
    """Add the key that words with the same shared parts have in common."""
    before = F.expr("left(word, int(first))")
    after = F.expr("if(last < shorter, right(word, int(shorter - last)), '')")
    return rows.withColumn("key", F.xxhash64("shorter", "first", "last", before, after))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced character.

    ``vocabulary`` has distinct ``word`` and their count ``n``. Returns ``word``,
    ``near`` and ``near_n``, with each pair in both directions.
    """
    rows = _keyed(_halves(vocabulary))
    total, ready = 0, []
    while True:
        rows = materialize(rows, "spelling")
        sizes = rows.groupBy("key").agg(F.count("*").alias("size"), F.max(F.col("last") - F.col("first")).alias("width"))
        large = sizes.where((F.col("size") > GROUP_WORDS) & (F.col("width") > 1)).select("key")
        total += rows.count()
        if large.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(large, "key", "left_anti"))
        # The difference lies in one half of the window; the other half is shared too.
        split = rows.withColumnsRenamed({"first": "from", "last": "to"}).join(large, "key", "left_semi")
        parts = "stack(2, `from`, (`from` + `to`) div 2, (`from` + `to`) div 2, `to`) as (first, last)"
        rows = _keyed(split.selectExpr("word", "n", "shorter", "asks", parts).where("first < last"))
    rows = ready[0]
    for more in ready[1:]:
        rows = rows.unionByName(more)
    backwards = F.col("shorter") - F.col("last") > F.col("first")
    bucket = F.pmod("key", F.lit(max(1, total // BUCKET_ROWS))) * 2 + backwards.cast("long")
    buckets = rows.select("word", "n", "asks", "first", "last", backwards.alias("backwards"), bucket.alias("bucket"))
    return buckets.groupBy("bucket").applyInArrow(_search, "word string, near string, near_n long")


def _with_root(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round goes twice as far."""
    links = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = materialize(moved, "spelling-roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """The regular form of every word of a corpus.

    ``words`` has one row per occurrence in column ``word``; other columns are
    ignored. Words of at least ``min_length`` characters and ``min_count``
    occurrences count. A word's ``form`` is its near word with the most
    occurrences (the first in order among equals) if it has at least ``dominance`` times as many as
    the word, else null; ``root`` is the end of the chain of forms, or the word itself.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (0 without near words) and
    ``form_n``. Nulls are ignored and an empty table gives no rows.
    """
    vocabulary = words.where(F.char_length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = materialize(vocabulary.where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    joined = vocabulary.join(best, "word", "left")
    regular = -F.col("best.less") >= dominance * F.col("n")
    forms = joined.select(
        "word",
        F.when(regular, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(regular, -F.col("best.less")).alias("form_n"),
    )
    return _with_root(materialize(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
