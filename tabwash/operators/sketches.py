"""Bounded-memory summaries: approximate quartiles, distinct counts, heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.functions.columns import long_form, present_value, qcol
from tabwash.operators.profile import _canonical_text
from tabwash.operators.stats import column_names

# Below this estimate a column's distinct count is recounted exactly.
EXACT_BELOW = 200


def approx_quartiles(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """One row: exact present count ``n`` and sketch quartiles ``p25, p50, p75``.

    One pass; the sketch's rank error is at most ``n / accuracy`` and each
    answer is a value that occurs in the data.
    """
    values = long_form(df, [column])
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def approx_iqr_outliers(df: DataFrame, column: str, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Fences from sketch quartiles, and the exact count of values strictly outside them."""
    q = approx_quartiles(df, column, accuracy)
    q1, q3 = q.select("p25").scalar(), q.select("p75").scalar()
    lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    v = present_value(df, column)
    return df.agg(F.count_if((v < lower) | (v > upper)).alias("outliers")).select(
        lower.alias("lower"), upper.alias("upper"), "outliers")


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """``(column_name, estimate)``: distinct present values per column (NaN, NULL excluded).

    HyperLogLog++ estimates for every column in one pass; columns whose estimate
    is below ``EXACT_BELOW`` are recounted exactly, which shuffles at most a few
    hundred values per such column after the map-side combine.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, estimate bigint")
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _canonical_text(df, c).alias("value"))
        for c in columns]))).where(F.col("value").isNotNull())
    # One sketch per column: the long form keeps each aggregation buffer one
    # sketch wide instead of one sketch per column side by side.
    est = cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("estimate"))
    low = est.where(F.col("estimate") < EXACT_BELOW).select("column_name")
    exact = (cells.join(F.broadcast(low), "column_name", "left_semi")
             .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("exact")))
    names = column_names(df, columns)
    return (names.join(F.broadcast(est), "column_name", "left")
            .join(F.broadcast(exact), "column_name", "left")
            .orderBy("position")
            .select("column_name",
                    F.when(F.coalesce("estimate", F.lit(0)) < EXACT_BELOW, F.coalesce("exact", F.lit(0)))
                    .otherwise(F.col("estimate")).cast("bigint").alias("estimate")))


def _misra_gries(batches: Iterator[pd.DataFrame], column: str, counters: int) -> Iterator[pd.DataFrame]:
    """Keep at most ``counters`` counts per partition, each low by at most n_part/(counters+1)."""
    summary = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch[column].dropna().value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    if len(summary):
        yield pd.DataFrame({column: summary.index.astype(str), "estimate": summary.values.astype("int64")})


def heavy_hitters(df: DataFrame, column: str, top: int = 20, counters: int = 2000) -> DataFrame:
    """The ``top`` most frequent non-NULL values with approximate counts, in bounded memory.

    Each partition keeps a Misra-Gries summary of ``counters`` entries; the
    summaries are merged by summing, so an estimate is low by at most
    ``N / (counters + 1)`` and every value above that share of rows is kept.
    """
    values = df.select(qcol(column).cast("string").alias(column)).where(qcol(column).isNotNull())
    summaries = values.mapInPandas(lambda it: _misra_gries(it, column, counters),
                                   f"`{column}` string, estimate bigint")
    merged = summaries.groupBy(qcol(column)).agg(F.sum("estimate").cast("bigint").alias("estimate"))
    return merged.orderBy(F.col("estimate").desc(), qcol(column)).limit(top)
