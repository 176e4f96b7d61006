"""Personal data against plain searches; all of it is invented for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendwise.llm import personal_data
from lendwise.llm.personal_data import find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(kind, m.group())]


def card(pick: random.Random) -> str:
    body = "4" + "".join(pick.choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if luhn(body + d))


@pytest.fixture(scope="module")
def found(spark):
    pick = random.Random(8)
    noise = ["a@b", "x.y@c-d.example.org.", "1.2.3.4.5.6.7.8", "256.1.1.1", "007.1.1.255", "10.0.00.0", "+1 (5", "555", "12 34 5", "é@é", "..@a.b", "a@b.c_d@e.f", "+", "+49 30 1234-5678", "😀", "0000000000000", "1234567890123456789012"]
    texts = [pick.choice(["", " ", "-", "ü "]).join(pick.choices([*noise, card(pick), "+1 (212) 555-0100"], k=pick.randint(0, 12))) for _ in range(600)]
    texts += [None, "", "7" * 50_000, "1." * 20_000, "4 " * 20_000, "a" * 50_000 + " @", "x@y." * 9_000, "+" + " " * 30_000]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(3, texts[3], 2, "y")]
    result = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string, plain int, row string").repartition(4)).collect()
    return texts, result


def test_plain_formats_match_a_plain_search(found):
    texts, rows = found
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert [tuple(s) for s in r["plain"]] == plain_spans(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_added_spans_do_not_overlap_others(found):
    for r in found[1]:
        spans = sorted((s["start"], s["end"]) for s in r["added"])
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert not any(a < p["end"] and p["start"] < b for a, b in spans for p in r["plain"])


def test_model_finds_what_strict_rules_miss(spark):
    # Phones without a plus and secrets are found; numbers with a wrong check digit, years and amounts stay.
    pick = random.Random(2)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    rows = [(k, f"word {card(pick)} and +1 (212) 555-{digits(4)} in 20{digits(2)}-0{digits(1)} for {digits(5)} or {digits(4)},{digits(2)}") for k in range(400)]
    wrong = lambda c: c[:-1] + str((int(c[-1]) + 1) % 10)
    rows += [(1000 + k, f"word {wrong(card(pick))} other") for k in range(50)]
    rows += [(2000 + k, f'token = "{"".join(pick.choices("0123456789abcdef", k=32))}"') for k in range(50)]
    rows += [(4000 + k, f"word (212) 555-{digits(4)} other") for k in range(50)]
    rows += [(3000 + k, f"word {digits(6)} other 20{digits(2)}-0{digits(1)}") for k in range(50)]
    result = {r["doc_id"]: [s["kind"] for s in r["added"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert not any(result[1000 + k] for k in range(50))
    assert sum(result[4000 + k] == ["phone"] for k in range(50)) >= 45
    assert all(result[2000 + k] == ["secret"] for k in range(50))
    assert not any(result[3000 + k] for k in range(50))


def test_redacted_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org or +1 (212) 555-0100!"), (2, "nothing")], "doc_id int, text string")
    spans = find_personal_data(docs)
    texts = docs.join(spans, "doc_id").select("doc_id", redact(F.col("text"), F.concat("plain", "added")).alias("text"))
    assert {r["doc_id"]: r["text"] for r in texts.collect()} == {1: "mail <email> or <phone>!", 2: "nothing"}
    assert find_personal_data(docs.where("false")).count() == 0


def test_every_labelled_candidate_teaches_the_model(spark):
    """Of 25,000 made-up candidates, the 600 that are personal have the largest hashes."""
    hashed = spark.range(25_001).select(F.col("id").alias("row"), F.lit("number").alias("kind"), F.lit(0).alias("start"), F.lit(12).alias("end"))
    place = F.row_number().over(Window.orderBy(F.xxhash64("row", "start", "kind").desc()))
    personal = F.col("place") <= 601
    features = {name: F.lit(0.0) for name in personal_data.FEATURES} | {"digits": F.when(personal, 12.0).otherwise(5.0)}
    candidates = hashed.withColumn("place", place).select(
        "row", "kind", "start", "end", F.lit("").alias("value"), F.lit("").alias("before"), F.lit(False).alias("plain"),
        *[c.alias(name) for name, c in features.items()],
        F.when(F.col("place") > 1, personal.cast("double")).alias("label"),
    )
    assert personal_data.accept_candidates(candidates).where("label is null").count() == 1
