"""Columns that the corpus jobs derive from their operators, against plain versions on a small table."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from corpus import LOWER, documents
from pyspark.sql import functions as F

from lendwise.llm import jobs

# Invented statements and contact data, appended to some documents.
EXTRA = [
    "Released under the MIT License. MIT license",
    "GNU General Public License and the Apache license",
    "mail a.b@example.org, call +1 (212) 555-0100 or 10.0.0.1",
    "4111 1111 1111 1111; token = 'a1b2c3d4e5f6a7b8c9d0'",
]


@pytest.fixture(scope="module")
def texts():
    return {i: f"{text or ''} {EXTRA[i % 7]}" if i % 7 < len(EXTRA) else text for i, text in dict(documents()).items()}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_license_columns(spark, tables, texts, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = jobs.label_licenses(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert len(rows) == len(texts)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r["doc_id"]] or "").translate(LOWER))
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k : k + len(p)]) == p]
        starts = [k for k, _ in places]
        base = sorted({label for _, label in places})
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(places), ",".join(base))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert set(base) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_personal_data_columns(spark, tables, texts):
    rows = {r["doc_id"]: r for r in jobs.find_private_spans(spark, tables).collect()}
    assert rows.keys() == texts.keys()
    formats = {"email": r"a\.b@example\.org", "ip": r"10\.0\.0\.1", "card": "4111 1111 1111 1111", "phone": r"\+1 \(212\) 555-0100 "}
    for i, text in texts.items():
        spans = [f"{kind}:{m.start()}:{m.end() - m.group().endswith(' ')}" for kind, p in formats.items() for m in re.finditer(p, text or "")]
        assert rows[i]["base_sha256"] == digest(",".join(spans)), (spans, rows[i]["spans"])
        assert [rows[i][f"n_{kind}"] for kind in formats] == [Counter(s.split(":")[0] for s in spans)[kind] for kind in formats]
        assert set(spans) <= set(rows[i]["spans"].split(",")) | {""}
    assert "secret:" in rows[3]["spans"]


def test_line_and_quality_columns(spark, tables, texts):
    kept = jobs.deduplicate_lines(spark, tables).collect()
    assert {r["doc_id"]: r["n_lines"] for r in kept} == {i: (t or "").count("\n") + 1 for i, t in texts.items()}
    untouched = [r for r in kept if not r["n_dropped"]]
    assert untouched and all(r["kept_sha256"] == digest(texts[r["doc_id"]] or "") for r in untouched)
    judged = jobs.judge_quality(spark, tables).select("doc_id", "n_symbols", F.col("base_failed"), "kept").collect()
    assert {r["doc_id"]: r["n_symbols"] for r in judged} == {i: len(re.findall(r"[#*$%&|<>]", t or "")) for i, t in texts.items()}
    assert not any(r["base_failed"] and r["kept"] for r in judged)
