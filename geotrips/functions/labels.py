"""District labels shown by the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a row without a district: Vietnamese for "unassigned" (NFC).
UNASSIGNED = "Chưa gán"


def district_label(c: str | Column = "district_name", default: str = UNASSIGNED) -> Column:
    """Null or empty district becomes ``default``; any other text is kept as is (no trimming)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
