"""Each corpus operator against a plain version on small rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from corpus import LOWER, documents, words
from pyspark.sql import functions as F

from lendwise.llm import near_duplicates, substrings
from lendwise.llm.benchmarks import find_leaks
from lendwise.llm.components import connected_components
from lendwise.llm.licenses import find_licenses
from lendwise.llm.lines import keep_lines, line_bitmaps
from lendwise.llm.near_duplicates import link_near_duplicates
from lendwise.llm.packing import best_fit_decreasing, pack_documents
from lendwise.llm.quality import RULES, ablation, fails, quality_ledger
from lendwise.llm.substrings import drop_repeated_passages
from lendwise.llm.token_counts import count_tokens
from lendwise.llm.urls import filter_urls
from lendwise.llm.warc import VERSION_LINE, read_archives, write_archives


@pytest.fixture(scope="module")
def docs(spark):
    """The documents with columns whose names clash with those of results."""
    rows = [(i, t, 1, "x", None) for i, t in documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, leaks string, line_counts int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where(F.lit(False))


def test_quality_measures(docs, empty):
    got = {r["doc_id"]: r["quality"] for r in quality_ledger(docs).collect()}
    for i, text in documents():
        own = words(text)
        runs = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        covered = {k + j for k in range(len(own) - 2) if runs[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected = (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected
    assert quality_ledger(empty).count() == 0


def test_ablation_counts_what_one_rule_rejects(docs):
    ledger = quality_ledger(docs)
    effect = {r["rule"]: r for r in ablation(ledger, "basic").collect()}
    short = ledger.where("quality.n_words < 50").count()
    assert effect["few_words"]["failing"] == short
    assert sum(r["rejected_by_it_alone"] for r in effect.values()) <= ledger.where(fails("basic")).count()


def test_symbol_rule_tells_menus_from_prose(spark, medium_tables):
    # No threshold was fitted to these labels, so all of them are held out.
    docs, labels = (spark.read.parquet(os.path.join(medium_tables, f"{name}.parquet")) for name in ("documents", "labels"))
    rule = F.col("quality.failures").bitwiseAND(F.lit(1 << list(RULES).index("many_symbols"))) != 0
    judged = quality_ledger(docs.select("doc_id", "text")).where("quality.n_words >= 50").select("doc_id", rule.alias("failed"))
    share = dict(judged.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id").groupBy("good").agg(F.avg(F.col("failed").cast("int"))).collect())
    assert share[1] == 0 and share[0] > 0.4


def test_repeated_passages(docs, empty):
    seen, expected = {}, {}
    for i, text in sorted(set(documents()), key=lambda r: r[0]):
        own, gone = words(text), set()
        for k in range(len(own) - 19):
            if seen.setdefault(tuple(own[k : k + 20]), (i, k)) != (i, k):
                gone.update(range(k, k + 20))
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    rows = drop_repeated_passages(docs).collect()
    assert len(rows) == len(documents())
    for r in rows:
        assert (r["n_words"], r["n_removed"], r["kept_text"]) == expected[r["doc_id"]]
        assert sum(s["end_word"] - s["first_word"] for s in r["repeats"]) == r["n_removed"]
    assert sum(e[1] for e in expected.values()) > 100
    assert drop_repeated_passages(empty).count() == 0


def test_lines_stay_in_their_first_document(docs, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first = {}
    for i, text in documents():
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), i), i)
    expected = {
        i: text and "\n".join(line for line in text.split("\n") if len(key(line)) < 10 or first[key(line)] == i)
        for i, text in documents()
    }
    rows = keep_lines(docs, line_bitmaps(docs)).collect()
    assert len(rows) == len(documents()) and {r["doc_id"]: r["text"] for r in rows} == expected
    assert sum(r["line_counts"]["dropped"] for r in rows) >= 7
    assert keep_lines(empty, line_bitmaps(empty)).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, empty, size):
    sets = {}
    for i, text in documents():
        own = words((text or "").translate(LOWER))
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = link_near_duplicates(docs, shingle_words=size).collect()
    assert len(rows) == len(documents())
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert link_near_duplicates(empty).count() == 0


def test_near_copies_of_a_large_group_stay_linked(spark, monkeypatch):
    # Invented notices: one text with two words of its own in each copy, in groups too large for one task.
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 60)
    text = [f"word{k}" for k in range(40)]
    rows = []
    for k in range(600):
        own = list(text)
        own[k % 40], own[(k * 7 + 3) % 40] = f"name{k}", f"date{k}"
        rows.append((k, " ".join(own)))
    linked = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    assert {r["component_id"] for r in linked.collect()} == {0}


@pytest.mark.parametrize("common, recall", [(70, 0.95), (75, 0.9)])
def test_pairs_meet_among_documents_of_one_template(monkeypatch, common, recall):
    # Invented notices: pairs 80% alike, whose template makes all notices 64% or 71% alike.
    monkeypatch.setattr(near_duplicates, "LEAF", 200)
    pick, pairs = random.Random(3), 6000
    template = " ".join(f"t{k}" for k in range(common))
    notice = lambda pair, side: " ".join([template, *(f"p{pair}x{k}" for k in range(80 - common)), *(f"{side}{pair}x{k}" for k in range(10))])
    keys = pick.sample(range(2 * pairs), 2 * pairs)
    prints = near_duplicates._fingerprints(1)(pa.array([notice(k // 2, "ab"[k % 2]) for k in keys]))
    sets = pa.record_batch([pa.array(keys), prints.field("size"), prints.field("tokens")], ["key", "size", "tokens"])
    nodes = pa.Table.from_batches(near_duplicates._roots(True)([sets]))
    groups = map(set, near_duplicates._similar_groups(80)(nodes)["keys"].to_pylist())
    met = {k // 2 for group in groups for k in group if k ^ 1 in group}
    assert len(met) >= recall * pairs


def test_components_of_chains_and_circles(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, 50: 50, 51: 50, 52: 50}


def test_leaks_are_found_whole_and_nothing_else(spark, docs):
    # Invented test items: two stand in documents, one with a changed word, one nowhere, one too short, one null.
    texts = dict(documents())
    inside = words(texts[85])[29_000:29_030]
    changed = [*inside[:29], "other"]
    items = [(1, " ".join(inside)), (2, " ".join(changed)), (3, "never seen words stand in this item at all"), (4, "one two"), (5, None)]
    found = find_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).where("size(leaks) > 0").collect()
    assert [(r["doc_id"], [x["item_id"] for x in r["leaks"]]) for r in found] == [(85, [1, 2])]
    assert find_leaks(docs, spark.createDataFrame([], "item_id int, text string")).where("size(leaks) = 0").count() == len(documents())


def test_leaks_need_question_and_answer(spark, monkeypatch):
    # Invented items of a question and an answer, in documents whole, in part, apart and with a changed word.
    from lendwise.llm import benchmarks

    pick = random.Random(6)
    prose = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    items = [(k, prose(12), prose(pick.choice([1, 4, 12]))) for k in range(60)]
    docs, expected = [], set()
    for k, question, answer in items:
        changed = question.split(" ")
        changed[0] = "other"
        for case, text in enumerate([f"{question}? {answer}.", f"{' '.join(changed)} {answer.upper()}", question, answer, f"{question} {prose(400)} {answer}"]):
            docs.append((10 * k + case, f"{prose(pick.randint(0, 300))} {text} {prose(50)}"))
            expected |= {(10 * k + case, k)} if case < 2 else set()
    documents = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame([(k, f"{q}? {a}") for k, q, a in items], "item_id int, text string")
    results = []
    for size in (1000, 7):
        monkeypatch.setattr(benchmarks, "INDEX_ITEMS", size)
        found = find_leaks(documents, benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", F.round("leak.score", 9))
        results.append({tuple(r) for r in found.collect()})
    assert {r[:2] for r in results[0]} == expected
    assert results[0] == results[1]  # scores don't depend on how the index is divided


def test_packing_is_gapless_and_round_trips(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        copies = 2 if i == 5 else 1
        assert sorted(pieces[i]) == sorted([(k, ids[k : k + 2048]) for k in range(0, len(ids), 2048)] * copies)
    for own in places.values():
        ends = [0, *(a + b for a, b in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert pack_documents(empty).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rooms, counts = [], {7: 3, 5: 4, 3: 9, 2: 5, 1: 1}
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting) if fitting else 10
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
    filled = Counter()
    for length, first, end, sequence, each, _ in best_fit_decreasing(counts, 10):
        for rank in range(end - first):
            filled[sequence + rank // each] += length
    assert sorted(10 - used for used in filled.values()) == sorted(rooms)


def test_tokens_add_up_by_section(docs):
    rows = count_tokens(docs, fields=("text", "leaks")).collect()
    texts = dict(documents())
    for r in rows:
        assert sum(s["tokens"] for s in r["sections"]) == r["n_tokens"]
        assert len(r["sections"]) == (texts[r["doc_id"]] or "").count("\n") + 2


def test_licenses(spark):
    # Invented statements.
    rows = [
        (1, "Released under the MIT License. More text"),
        (2, "the GNU General Public License, version 3 and the Apache License"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "mit der Lizenz"),
        (5, None),
        (6, ""),
        (1, "Released under the MIT License. More text"),
    ]
    found = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    labels = {i: sorted({x["label"] for x in r["finds"] or []}) for i, r in found.items()}
    assert labels == {1: ["mit"], 2: ["apache", "gpl"], 3: ["cc-by-nc"], 4: [], 5: [], 6: []}
    assert sorted((x["start"], x["label"]) for x in found[2]["places"]) == [(2, "gpl"), (9, "apache")]
    assert found[5]["n_words"] == 0 and found[5]["score"] == 0 and found[1]["n_words"] == 7


def test_licenses_named_without_the_word(spark):
    # Invented statements.
    rows = [("gpl", "Released under the GPLv3"), ("cc0", "data available\nunder CC0."), ("bsd", "Distributed under the BSD"), (None, "sold by the yard")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r["doc_id"]: [x["label"] for x in r["finds"] or []] for r in found} == {"gpl": ["gpl"], "cc0": ["cc0"], "bsd": ["bsd"], None: []}


def test_license_texts_without_a_name(spark):
    rows = [
        ("mit", "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software"),
        ("bsd", "Redistribution and use in source and binary forms, with or without\n * modification, are permitted"),
        ("isc", "Permission to use this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appears"),
        ("json", "The Software shall be used for Good, not Evil."),
        ("agpl", "Your modified version must prominently offer all users interacting with it remotely through a computer network"),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        (None, "permission was granted, free of charge"),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert {x["label"] for x in r["finds"] or []} - {"public-domain"} == {r["doc_id"]} - {None}


def test_url_models_tell_unruled_urls_apart(spark):
    # Invented addresses: the rules cover two hosts, the models must carry over to others.
    rows = [(k, f"http://good.org/garden-flower-{k % 50}/rose") for k in range(300)]
    rows += [(1000 + k, f"http://bad.com/xxqz{k % 50}-zzkqx-qqzx") for k in range(300)]
    rows += [(2000 + k, f"https://other.net/flower-garden-{k}") for k in range(40)]
    rows += [(3000 + k, f"https://other.net/zzkq-xxqz-{k}") for k in range(40)]
    rows += [(5000, None), (5001, "no address"), (5001, "no address"), (5002, "HTTP://Good.ORG?x#y")]
    judged = filter_urls(spark.createDataFrame(rows, "page_id int, url string"), [("good.org/", "allow"), ("bad.com/", "block")]).collect()
    assert len(judged) == len(rows)
    right = [(r["verdict"] == "allow") == (r["page_id"] < 3000) for r in judged if 2000 <= r["page_id"] < 4000]
    assert sum(right) >= 0.9 * len(right)
    assert {(r["page_id"], r["host"], r["path"], r["rule"]) for r in judged if r["page_id"] >= 5000} == {
        (5000, "", "", None), (5001, "", "", None), (5002, "good.org", "", None)
    }


def test_url_models_learn_a_rule_of_digits(spark):
    # Invented addresses. Pages whose number begins with 1 are blocked; half of them only the models see.
    pick = random.Random(9)
    page = lambda start: f"{start}{pick.randint(100, 999)}"
    rows = [(k, f"https://a.org/{pick.choice(['en', 'fr'])}/{page(pick.choice('23456789'))}") for k in range(400)]
    rows += [(1000 + k, f"https://a.org/en/{page(1)}") for k in range(200)]
    rows += [(2000 + k, f"https://b.org/en/{page(1)}") for k in range(50)]
    rows += [(3000 + k, f"https://b.org/en/{page(pick.choice('23456789'))}") for k in range(50)]
    rules = [("a.org/", "allow"), ("a.org/en/1", "block")]
    judged = filter_urls(spark.createDataFrame(rows, "page_id int, url string"), rules).where("page_id >= 2000").collect()
    right = [(r["verdict"] == "block") == (r["page_id"] < 3000) for r in judged]
    assert len(right) == 100 and sum(right) >= 95


def test_url_filter_without_rows(spark):
    judged = filter_urls(spark.createDataFrame([], "page_id int, url string, gram int, host string"), [("a.org/", "allow")])
    assert judged.count() == 0


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, tmp_path, compression):
    # Invented pages; some payloads hold version lines and whole false records.
    fake = f"{VERSION_LINE}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "a", "<p>é</p>"), (2, "b", "<p>é</p>"), (3, None, None), (4, "c", ""), (5, "d", f"x{fake}y"), (6, "e", fake), (7, "f\r\nWARC/1.1", VERSION_LINE * 3), (8, "g", "\r\n\r\n")]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), folder, compression=compression)
    last = {html or "": i for i, _, html in rows}
    expected = set()
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = last[html or ""] != i
        expected.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", last[html or ""] if revisit else None))
    got = read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
    assert not re.search("99", str({r["page_id"] for r in got}))


def test_archives_do_not_depend_on_how_files_are_split(spark, tmp_path, monkeypatch):
    # Invented pages with version lines inside; the second scan cuts the files into other parts.
    from lendwise.llm import warc

    rows = [(k, "a", f"page {k} " + f"x{VERSION_LINE}y" * (k % 5)) for k in range(60)] + [(7, "a", "again")]
    folder, setting, scans = str(tmp_path / "archives"), "spark.sql.files.maxPartitionBytes", iter(["700", "90000000"])
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(4), folder, compression="none")
    before, materialize = spark.conf.get(setting), warc.materialize

    def then_split_otherwise(df, job):
        spark.conf.set(setting, next(scans))
        result = materialize(df, job)
        spark.conf.set(setting, next(scans))
        return result

    monkeypatch.setattr(warc, "materialize", then_split_otherwise)
    try:
        got = read_archives(spark, folder, [VERSION_LINE]).select("page_id", "payload_bytes").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, got)) == sorted((i, len(html)) for i, _, html in rows)


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up records in the older version with ids as other programs write them.
    body = "HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    record = lambda name: f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    (tmp_path / "old.warc").write_bytes((record("a-1") + record("b-2")).encode())
    got = read_archives(spark, str(tmp_path)).select("record_id", "page_id", "payload_bytes", "payload_digest").collect()
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    assert {tuple(r) for r in got} == {(f"urn:uuid:{name}", None, 5, digest) for name in ("a-1", "b-2")}
    assert read_archives(spark, str(tmp_path)).where("page_id is not null").isEmpty()


def test_passage_hashes_travel_in_full_rows_at_any_number_of_partitions():
    pick = random.Random(3)
    batches = [
        pa.RecordBatch.from_pydict(
            {"id": [k], "row_key": [k * 7], "text": [" ".join(str(pick.random()) for _ in range(20_000))]},
            pa.schema([("id", pa.int64()), ("row_key", pa.int64()), ("text", pa.string())]),
        )
        for k in range(30)
    ]
    for partitions in (8, 2000):
        sent = list(substrings._probe_blocks(10, 2 * partitions)(iter(batches)))
        hashes = sum(len(x) for b in sent for column in ("hashes", "checks") for x in b.column(column).to_pylist()) // 4
        assert hashes == 30 * (20_000 - 9)
        assert sum(b.num_rows for b in sent) < hashes / 100
