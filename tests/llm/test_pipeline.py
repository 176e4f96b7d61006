"""Each stage of the document pipeline on a small table with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

pick = random.Random(11)
VOCABULARY = ["".join(pick.choices("abcdefghij", k=pick.randint(3, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(pick.choices(VOCABULARY, k=n))


# Invented texts: good prose, a near copy, a leaked test item, a shared line, junk, and rows without words.
ITEM = f"{prose(30)}? {prose(12)}."
LINE = prose(9)
TEXTS = {k: prose(120) for k in range(1, 6)}
TEXTS[6] = TEXTS[2] + " changed"
TEXTS[7] = f"{prose(60)} {ITEM} {prose(60)}"
TEXTS[8], TEXTS[9] = f"{LINE}\n{prose(90)}", f"{prose(90)}\n{LINE}"
TEXTS |= {10: "menu | home | " * 60, 11: None, 12: "", 13: " \n\t"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    rows = [(i, t, None, "s", len(t or ""), 1, "x", 2, 3) for i, t in TEXTS.items()]
    kind = "doc_id long, text string, lang string, source string, n_chars long, row_key int, lines string, dropped int, _lines int"
    spark.createDataFrame([*rows, rows[0]], kind).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


EFFECTS = {
    "quality rules": {10, 11, 12, 13},
    "line dedup": {11, 12, 13},
    "near-duplicates": {6},
    "benchmark decontamination": {7},
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_drops_only_what_it_should(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert TEXTS.keys() - {r["doc_id"] for r in rows} == EFFECTS[name]
    assert all((r["row_key"], r["lines"], r["dropped"], r["_lines"]) == (1, "x", 2, 3) for r in rows)
    changed = {r["doc_id"] for r in rows if r["text"] != TEXTS[r["doc_id"]]}
    assert changed == ({9} if name == "line dedup" else set())
    assert stage(spark, docs.where(F.lit(False)), folder).count() == 0


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == TEXTS.keys() - set().union(*EFFECTS.values())
