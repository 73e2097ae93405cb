"""Size checks that decide whether a side of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Default bound on the rows of a table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    Runs ``limit(rows + 1).count()``, so it reads no more than ``rows + 1`` rows however
    large the table is.
    """
    return df.limit(rows + 1).count() <= rows
