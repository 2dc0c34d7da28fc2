"""Small shared helpers for the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (catalog rows, status fields, profiles, model lists) are
# broadcast only when they are at most this many rows. Above it the join
# falls back to a shuffle join, so a broadcast never grows with the facts.
BROADCAST_MAX_ROWS = 200_000

_checked: dict[tuple, bool] = {}


def small_broadcast(df: DataFrame, what: str = "", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` if its row count is within ``max_rows``, else ``df``.

    The count is taken once per distinct plan (by its semantic hash), so the
    same catalog subset is checked once per session; dimension tables are
    cached, so the check is cheap.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    ok = _checked.get(key)
    if ok is None:
        ok = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = ok
    return F.broadcast(df) if ok else df


def collapse_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key with ``n_copies``, ``conflicting`` and one whole row ``row``.

    The rows of a key are all equal exactly when their smallest and largest
    row (as structs) are equal, so one aggregation with map-side partial
    results answers both questions; no row is ever merged column by column.
    """
    rest = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("n_copies"),
        F.min(F.struct(*rest)).alias("row"),
        F.max(F.struct(*rest)).alias("_hi"),
    ).select(
        *key, "n_copies", (~F.col("row").eqNullSafe(F.col("_hi"))).alias("conflicting"), "row"
    )


def distinct_rows_once(df: DataFrame, key: list[str]) -> DataFrame:
    """Exact repeated rows count once, and every key with conflicting rows is dropped."""
    cols = df.columns
    return collapse_key(df, key).filter(~F.col("conflicting")).select(*key, "row.*").select(*cols)
