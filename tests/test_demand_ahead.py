"""Demand forecasts beyond the data agree with an independent least-squares solve."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lendwise.plans import forecasting
from lendwise.sources.tables import read_loans


def test_year_ahead_continues_every_category(spark, small_tables):
    loans = read_loans(spark, small_tables).select("loan_id", "book_category", "borrow_date").distinct()
    month = 12 * F.year("borrow_date") + F.month("borrow_date") - 1
    rows = loans.select("book_category", month.alias("month")).collect()
    last = max(r["month"] for r in rows)
    counts = Counter((r["book_category"], r["month"]) for r in rows if r["book_category"] is not None)
    terms = lambda k, m: [1, k, np.sin(2 * np.pi * (m % 12 + 1) / 12), np.cos(2 * np.pi * (m % 12 + 1) / 12)]
    expected = {}
    for category in {c for c, _ in counts}:
        first = min(m for c, m in counts if c == category)
        months = range(first, last + 1)
        if len(months) < 12:
            continue
        x = np.array([terms(m - first, m) for m in months])
        fit = np.linalg.lstsq(x, np.array([counts[category, m] for m in months]), rcond=None)[0]
        for m in range(last + 1, last + 13):
            expected[category, m] = (m - first, np.dot(terms(m - first, m), fit))
    found = forecasting.demand_forecast_ahead(spark, small_tables).collect()
    assert len(found) == 12 * len({c for c, _ in counts})
    got = {(r["book_category"], 12 * r["borrow_date"].year + r["borrow_date"].month - 1): r for r in found}
    assert expected
    for key, (index, demand) in expected.items():
        assert got[key]["time_idx"] == index
        assert np.isclose(got[key]["predicted_demand"], demand, atol=1e-6)
