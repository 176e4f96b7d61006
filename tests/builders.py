"""Small hand-made tables for boundary tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime

from lendwise.sources.tables import BOOKS_SCHEMA, LOANS_SCHEMA, POLICY_SCHEMA

D = datetime.date


def loans_frame(spark, rows):
    """Loans from dicts; missing columns are null, ``loan_id`` defaults to a counter."""
    names = [f.name for f in LOANS_SCHEMA.fields]
    full = []
    for i, row in enumerate(rows):
        values = {"loan_id": f"L{i:04d}", "user_id": "u1", "user_role": "student"}
        values.update(row)
        full.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(full, LOANS_SCHEMA)


def books_frame(spark, rows):
    names = [f.name for f in BOOKS_SCHEMA.fields]
    full = []
    for row in rows:
        values = {"listed_at": datetime.datetime(2019, 1, 1)}
        values.update(row)
        full.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(full, BOOKS_SCHEMA)


def policy_frame(spark):
    return spark.createDataFrame(
        [("student", 14), ("faculty", 21), ("staff", 10)], POLICY_SCHEMA
    )
