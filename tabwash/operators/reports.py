"""Before-and-after reports of an edit to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.operators.profile import info


def _side(df: DataFrame, tag: str) -> DataFrame:
    """One aggregate over ``df``: per column its position, type, missing count and the row count."""
    i = info(df)
    return i.select("column_name", F.col("position").alias(f"pos_{tag}"),
                    F.col("total_rows").alias(f"rows_{tag}"),
                    (F.col("total_rows") - F.col("non_missing")).alias(f"missing_{tag}"),
                    F.col("data_type").alias(f"type_{tag}"))


def change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per column name of either side: row counts, missing counts, type names.

    Row counts are whole-table counts (the same in every row); missing counts
    and types are NULL on the side where the column is absent. Both sides are
    one-pass aggregates reshaped to one row per column, so the join is between
    two tables as small as the schemas.
    """
    b, a = _side(before, "before"), _side(after, "after")
    rows_b = b.select(F.max("rows_before").alias("r")).select("r").scalar()
    rows_a = a.select(F.max("rows_after").alias("r")).select("r").scalar()
    joined = b.join(a, "column_name", "full_outer")
    return (joined.orderBy(F.coalesce("pos_before", "pos_after"), "pos_after")
            .select("column_name",
                    F.coalesce(rows_b, F.lit(0)).cast("bigint").alias("rows_before"),
                    F.coalesce(rows_a, F.lit(0)).cast("bigint").alias("rows_after"),
                    "missing_before", "missing_after", "type_before", "type_after"))
