"""Current state of loans from a change feed of loan updates.

The state of a loan is its update with the greatest ``updated_at``; updates
equal in loan id and ``updated_at`` are identical copies. "Latest wins" is
associative, commutative and idempotent, so the state does not depend on
arrival order, late records or replayed copies, and partial states can be
merged in any grouping - the property the streaming jobs rely on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.sources.tables import LOAN_COLUMNS

STATE_COLUMNS = [*LOAN_COLUMNS, "updated_at"]


def latest_state(updates: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """One row per loan id: its latest update (``columns``, by default the ten of a loan and ``updated_at``).

    ``max_by`` is an ordinary aggregate, combined map-side, so a loan with
    many corrections costs no more than any other.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return (
        updates.groupBy("loan_id")
        .agg(F.max_by(row, F.col("updated_at")).alias("s"))
        .select(*[F.col(f"s.{c}").alias(c) for c in columns])
    )


def append_loans(loans: DataFrame, *batches: DataFrame) -> DataFrame:
    """Union loan tables by column name, keeping repeated rows."""
    result = loans.select(*LOAN_COLUMNS)
    for batch in batches:
        result = result.unionByName(batch.select(*LOAN_COLUMNS))
    return result


def loan_versions(updates: DataFrame) -> DataFrame:
    """Every version of every loan with the time it held, from ``valid_from`` up to ``valid_to``.

    A late record takes its place between the versions around it; the latest version has no
    end. Copies count once.
    """
    next_one = F.lead("updated_at").over(Window.partitionBy("loan_id").orderBy("updated_at"))
    versions = updates.dropDuplicates(["loan_id", "updated_at"])
    return versions.select(*LOAN_COLUMNS, F.col("updated_at").alias("valid_from"), next_one.alias("valid_to"), "received_at")
