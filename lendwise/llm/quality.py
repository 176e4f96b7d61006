"""Quality rules as a ledger: measure once, judge under any policy later.

Every rule is evaluated for every document; the ledger keeps the measurements
and one failure bit per rule. A policy is a set of rules, so a new policy, or
the effect of leaving a rule out, needs no second look at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.text import (
    is_space,
    line_spans,
    mix,
    owners,
    span_hashes,
    text_bytes,
    totals,
    whole_windows,
    window_hashes,
    with_text_column,
    word_spans,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")

# Rules in the order of their bits: a document fails a rule where its condition holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
}

# Each version of a policy names the rules that reject a document.
POLICIES = {
    "basic": ("few_words", "repeated_phrases"),
    "standard": tuple(RULES),
}


def _measure(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    document = owners(first)
    n = len(offsets) - 1

    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>")] = True
    solid = ~is_space(data)

    line_starts, line_ends, first_line = line_spans(data, offsets)
    filled = np.append(0, np.cumsum(solid))
    filled = filled[line_ends] > filled[line_starts]
    keys = span_hashes(data, line_starts, line_ends) ^ mix(owners(first_line).astype(np.uint64) + np.uint64(1))
    keys, line_document = keys[filled], owners(first_line)[filled]
    order = np.argsort(keys, kind="stable")
    again = order[1:][keys[order][1:] == keys[order][:-1]]

    words = span_hashes(data, starts, ends)
    window = whole_windows(first, 3)
    phrases = window_hashes(words, 3)[window] ^ mix(document[window].astype(np.uint64) + np.uint64(1))
    order = np.argsort(phrases)
    same = phrases[order][1:] == phrases[order][:-1]
    repeated = np.zeros(len(phrases), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[window[repeated] + k] = True

    measured = {
        "n_words": np.diff(first),
        "word_chars": totals(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": totals(symbol[data], offsets),
        "n_lines": np.diff(first_line),
        "n_dup_lines": np.bincount(line_document[again], minlength=n),
        "n_repeat_words": totals(covered, first),
        "n_capitals": totals((data >= 65) & (data <= 90), offsets),
    }
    return pa.StructArray.from_arrays([pa.array(measured[m], pa.int64()) for m in MEASURES], list(MEASURES))


def quality_ledger(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append struct column ``quality``: the measurements and ``failures``, a bit per rule.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words, so it fails ``few_words``. Repeated rows are measured
    alike. An input column named ``quality`` is replaced.
    """
    kind = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    measured = with_text_column(docs, "quality", kind, _measure, text, keep_text)
    bits = [
        F.when(F.expr(_on_ledger(condition)), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
        for k, condition in enumerate(RULES.values())
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("quality", F.col("quality").withField("failures", failures))


def _on_ledger(condition: str) -> str:
    return " ".join(f"quality.{word}" if word in MEASURES else word for word in condition.split())


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under ``policy``."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a document of the ledger fails any rule of ``policy``."""
    return F.col("quality.failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects.

    Documents are first counted by their failure bits, of which there are few
    combinations, so the comparison of rules works on a small table.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(
        F.col("quality.failures").bitwiseAND(F.lit(mask)).alias("failures")
    ).agg(F.count("*").alias("documents"))
    rules = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                for k, rule in enumerate(RULES)
                if rule in POLICIES[policy]
            ]
        )
    )
    failed = F.col("r.bit").bitwiseAND(F.col("failures")) != 0
    return (
        counts.select("failures", "documents", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(failed, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias(
                "rejected_by_it_alone"
            ),
        )
    )
