"""Text expressions used in report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of the title kept in a risk chart label.
LABEL_TITLE_CHARS = 22

# Separator between the short title and the role initial.
LABEL_SEPARATOR = " | "


def risk_label(title: Column, role: Column) -> Column:
    """Short title, a spaced bar and the upper-case role initial.

    ``concat`` (not ``concat_ws``) so that a missing title or role gives a
    missing label rather than a half-built one. Lengths count code points.
    """
    return F.concat(
        F.substring(title, 1, LABEL_TITLE_CHARS),
        F.lit(LABEL_SEPARATOR),
        F.upper(F.substring(role, 1, 1)),
    )
