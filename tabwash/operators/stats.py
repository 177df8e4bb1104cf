"""Per-column statistics as small DataFrames that other operators reuse.

All of these return one row per column (or per column and group) and are
meant to be consumed inside the same plan, either joined on ``column_name``
(bounded by the table's width, so safe to broadcast) or as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwash.functions.columns import long_form
from tabwash.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, position)`` for ``columns``: a frame as wide as the schema."""
    rows = [(c, df.columns.index(c) + 1) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int")


def quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(column_name, n, p25, p50, p75)`` for each column with a present value."""
    values = long_form(df, list(columns))
    return exact_quantiles(values, ["column_name"], QUARTILES, names=["p25", "p50", "p75"],
                           accuracy=accuracy)


def summary(df: DataFrame, columns: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(column_name, position, count, mean, std, min, p25, p50, p75, max)`` for every column.

    Moments ride along in the first pass of the quantile computation, so the
    whole summary costs two passes over the values.
    """
    values = long_form(df, list(columns))
    q = exact_quantiles(values, ["column_name"], QUARTILES, names=["p25", "p50", "p75"], accuracy=accuracy,
                        extra={"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max})
    names = column_names(df, columns)
    return (names.join(F.broadcast(q), "column_name", "left")
            .select("column_name", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
               accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(column_name, q1, q3, iqr, lower, upper)`` for each column with a present value."""
    q = quartiles(df, columns, accuracy)
    iqr = F.col("p75") - F.col("p25")
    return q.select("column_name", F.col("p25").alias("q1"), F.col("p75").alias("q3"),
                    iqr.alias("iqr"), (F.col("p25") - k * iqr).alias("lower"),
                    (F.col("p75") + k * iqr).alias("upper"))


def scalar(frame: DataFrame, column: str) -> Column:
    """A column of a one-row frame as a scalar subquery (NULL when the frame is empty)."""
    return frame.select(column).scalar()


def fence_scalars(df: DataFrame, column: str, k: float = 1.5) -> tuple[Column, Column]:
    """Lower and upper IQR fences of one column as scalar subqueries."""
    fences = iqr_fences(df, [column], k)
    return scalar(fences, "lower"), scalar(fences, "upper")
