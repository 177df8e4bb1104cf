"""Profiling aggregations: info, describe, missing counts, correlation,
histogram, value counts, density, box-plot numbers, missing maps.

Every report is a long-form DataFrame with a fixed schema. Each one scans the
input once per statistic family with all columns batched into one aggregate,
so the work is one pass plus small shuffles regardless of table width.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwash.functions.columns import (
    as_double, field, is_floating, long_form, micros_to_ntz, missing, numeric_columns,
    present_value, qcol, temporal_columns, text_columns, type_name,
)
from tabwash.operators.quantiles import exact_quantiles
from tabwash.operators.stats import QUARTILES, column_names, scalar, summary


def info(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type name, present count, total rows."""
    aggs = [F.count_if(~missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(type_name(f.dataType)).alias("data_type"),
                 F.col(f"_m{i}").alias("non_missing"), F.col("_rows").alias("total_rows"))
        for i, f in enumerate(df.schema.fields)
    ])
    return one.select(F.inline(rows))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: missing cells (NULL, or NaN in floating columns) and whether any exist."""
    aggs = [F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(df.columns)
    ])
    return one.select(F.inline(rows)).withColumn("any_missing", F.col("missing") > 0)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    return (summary(df, columns).orderBy("position")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_datetime(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, min, interpolated quartiles and max per timestamp column.

    Values are taken as microseconds since the epoch and results are rounded
    down to the microsecond.
    """
    columns = list(columns) if columns is not None else temporal_columns(df)
    # The mean is summed exactly in decimal: a double sum of microsecond
    # values near 1.7e15 drifts by whole microseconds on large tables.
    values = long_form(df, columns)
    q = exact_quantiles(values, ["column_name"], QUARTILES, names=["p25", "p50", "p75"], extra={
        "mean": lambda v: F.sum(v.cast("decimal(38,0)")) / F.count(F.lit(1)), "min": F.min, "max": F.max})
    out = (column_names(df, columns).join(F.broadcast(q), "column_name", "left")
           .withColumn("count", F.coalesce("n", F.lit(0)).cast("bigint")).orderBy("position"))

    def back(c: str):
        return micros_to_ntz(F.floor(F.col(c))).alias(c)

    return out.select("column_name", "count", back("mean"), back("min"), back("p25"),
                      back("p50"), back("p75"), back("max"))


def _value_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` over non-NULL values of text columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).alias("value"))
                      for c in columns])
    cells = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency."""
    columns = list(columns) if columns is not None else text_columns(df)
    names = column_names(df, columns)
    if not columns:
        return names.select("column_name", F.lit(0).cast("bigint").alias("count"),
                            F.lit(0).cast("bigint").alias("unique"),
                            F.lit(None).cast("string").alias("top"),
                            F.lit(None).cast("bigint").alias("freq"))
    counts = _value_counts_long(df, columns)
    summary = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    return (names.join(F.broadcast(summary), "column_name", "left").orderBy("position")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top",
                    F.col("freq").cast("bigint").alias("freq")))


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per distinct non-NULL value of ``column``, compared exactly."""
    v = present_value(df, column)
    return (df.select(v.alias(column)).where(qcol(column).isNotNull())
            .groupBy(qcol(column)).agg(F.count(F.lit(1)).alias(name)))


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r and pairwise-complete n for every ordered pair of numeric columns.

    r is NULL when n < 2 or either column is constant over the complete pairs.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "col_a string, col_b string, r double, n bigint")
    vals = df.select(*[as_double(df, c).alias(f"_c{i}") for i, c in enumerate(columns)])
    aggs, rows = [], []
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            a, b = F.col(f"_c{i}"), F.col(f"_c{j}")
            tag = f"{i}_{j}"
            aggs += [F.count_if(a.isNotNull() & b.isNotNull()).alias(f"n{tag}"),
                     F.regr_sxy(b, a).alias(f"xy{tag}"), F.regr_sxx(b, a).alias(f"xx{tag}"),
                     F.regr_syy(b, a).alias(f"yy{tag}")]
    one = vals.agg(*aggs)
    for i, ca in enumerate(columns):
        for j, cb in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            tag = f"{lo}_{hi}"
            n, xy, xx, yy = (F.col(f"n{tag}"), F.col(f"xy{tag}"), F.col(f"xx{tag}"), F.col(f"yy{tag}"))
            defined = (n >= 2) & (xx > 0) & (yy > 0)
            if i == j:
                r = F.when(defined, F.lit(1.0))
            else:
                r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), xy / F.sqrt(xx * yy))))
            rows.append(F.struct(F.lit(ca).alias("col_a"), F.lit(cb).alias("col_b"),
                                 r.alias("r"), n.alias("n")))
    return one.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, column: str) -> DataFrame:
    """Equal-width histogram with NumPy's automatic bin count.

    width = min(max(fd, range/sqrt(n)/2), range/(log2(n)+1)), fd = 2 IQR / cbrt(n);
    bins = ceil(range/width), or 1 for a constant column. Bins are half-open
    except the last, which holds the maximum. Empty bins are listed.
    """
    values = long_form(df, [column])
    agg = values.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                     F.max("value").alias("hi"))
    q = exact_quantiles(values, ["column_name"], [0.25, 0.75], names=["q1", "q3"])
    n, lo, hi = scalar(agg, "n"), scalar(agg, "lo"), scalar(agg, "hi")
    q1, q3 = scalar(q, "q1"), scalar(q, "q3")
    rng = hi - lo
    fd = 2.0 * (q3 - q1) / F.cbrt(n.cast("double"))
    sqrt_w = rng / F.sqrt(n.cast("double")) / 2.0
    sturges = rng / (F.log2(n.cast("double")) + 1.0)
    width = F.least(F.greatest(fd, sqrt_w), sturges)
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.ceil(rng / width)).cast("int")

    spark = df.sparkSession
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(1), bins)).alias("bin")).where(n > 0)
    lower = lo + (F.col("bin") - 1) * rng / bins
    upper = lo + F.col("bin") * rng / bins
    grid = grid.select("bin", lower.alias("lower"), upper.alias("upper"))

    guess = F.least(F.greatest(F.floor((F.col("value") - lo) / rng * bins) + 1, F.lit(1)), bins)
    guess = F.when(rng == 0, F.lit(1)).otherwise(guess).cast("int")
    edge_lo = lo + (guess - 1) * rng / bins
    edge_hi = lo + guess * rng / bins
    fixed = (F.when((F.col("value") < edge_lo) & (guess > 1), guess - 1)
             .when((F.col("value") >= edge_hi) & (guess < bins), guess + 1)
             .otherwise(guess))
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def kde(df: DataFrame, column: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` evenly spaced points from min to max.

    Bandwidth is Scott's rule ``h = s * n^(-1/5)`` with the sample standard
    deviation. No rows when n < 2 or s = 0. Copies of a value are counted once
    with a weight, so repeated values cost one kernel evaluation per point.
    """
    values = long_form(df, [column])
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                       F.min("value").alias("lo"), F.max("value").alias("hi"))
    n, s, lo, hi = (scalar(stats, c) for c in ("n", "s", "lo", "hi"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = F.when(F.lit(grid) > 1, (hi - lo) / (grid - 1)).otherwise(F.lit(0.0))
    weighted = values.groupBy("value").agg(F.count(F.lit(1)).alias("w"))
    points = F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point")
    expanded = weighted.where((n >= 2) & (s > 0)).select("value", "w", points)
    x = lo + (F.col("point") - 1) * step
    z = (x - F.col("value")) / h
    dens = expanded.groupBy("point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("_k"))
    norm = n.cast("double") * h * math.sqrt(2.0 * math.pi)
    return dens.select(F.col("point").cast("int").alias("point"), x.alias("x"),
                       (F.col("_k") / norm).alias("density")).orderBy("point")


def box_stats(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """n, quartiles, whiskers (extreme values inside the fences) and outlier count."""
    values = long_form(df, [column])
    q = exact_quantiles(values, ["column_name"], QUARTILES, names=["q1", "median", "q3"])
    q1, med, q3 = scalar(q, "q1"), scalar(q, "median"), scalar(q, "q3")
    lower = q1 - k * (q3 - q1)
    upper = q3 + k * (q3 - q1)
    v = F.col("value")
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lower, v)).alias("lower_whisker"),
        F.max(F.when(v <= upper, v)).alias("upper_whisker"),
        F.count_if((v < lower) | (v > upper)).alias("outliers"),
    ).select("n", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
             "lower_whisker", "upper_whisker", "outliers")


def missing_map(df: DataFrame, bucket: F.Column, bucket_name: str = "bucket") -> DataFrame:
    """Share of missing cells per column for each bucket of rows (a missingness heatmap).

    ``bucket`` is any expression grouping rows, e.g. the calendar date of a load
    time; buckets are rows of the report instead of pixels of a picture.
    """
    aggs = [F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    per = df.groupBy(bucket.alias(bucket_name)).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("_m"))
                      for i, c in enumerate(df.columns)])
    return per.select(bucket_name, "rows", F.inline(cells)).select(
        bucket_name, "column_name", "rows", (F.col("_m") / F.col("rows")).alias("missing_share"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct present values per column (NaN and NULL excluded).

    Values are grouped per column after a map-side partial aggregation, so a
    hot value costs one row per task before the shuffle.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_values bigint")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _canonical_text(df, c).alias("value"))
                      for c in columns])
    long = df.select(F.inline(cells)).where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def _canonical_text(df: DataFrame, name: str) -> F.Column:
    """Text key that is equal exactly when two values of the column are equal."""
    dtype = field(df, name).dataType
    c = qcol(name)
    if is_floating(dtype):
        c = F.nanvl(c, F.lit(None).cast(dtype))
        c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")
