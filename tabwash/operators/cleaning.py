"""Missing values, duplicates and outliers.

Fill values and fences are computed once over the whole table and enter the
row-level plan as scalar subqueries, so the projection or filter that applies
them stays a narrow, code-generated stage with no join and no collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwash.functions.columns import (
    field, is_numeric, long_form, missing, nan_to_null, numeric_columns, present_value, qcol,
)
from tabwash.operators.quantiles import exact_quantiles
from tabwash.operators.stats import fence_scalars, scalar

# ---------------------------------------------------------------- missing values


def _targets(df: DataFrame, columns: Sequence[str] | str | None, numeric_only: bool, what: str) -> list[str]:
    if columns is None:
        return numeric_columns(df) if numeric_only else list(df.columns)
    cols = [columns] if isinstance(columns, str) else list(columns)
    for c in cols:
        f = field(df, c)
        if numeric_only and not is_numeric(f.dataType):
            raise ValueError(f"column {c!r} is {f.dataType.simpleString()}, not numeric; "
                             f"{what} imputation needs numbers")
    return cols


def _replace(df: DataFrame, fills: dict[str, F.Column]) -> DataFrame:
    return df.select([fills[c].alias(c) if c in fills else qcol(c) for c in df.columns])


def impute_mean(df: DataFrame, columns: Sequence[str] | str | None = None) -> DataFrame:
    """Fill missing values (NULL, NaN) with the column mean; filled columns become double."""
    cols = _targets(df, columns, True, "mean")
    if not cols:
        return df
    means = df.agg(*[F.avg(present_value(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    fills = {c: F.coalesce(present_value(df, c).cast("double"), scalar(means, f"_m{i}"))
             for i, c in enumerate(cols)}
    return _replace(df, fills)


def impute_median(df: DataFrame, columns: Sequence[str] | str | None = None) -> DataFrame:
    """Fill missing values with the interpolated median; filled columns become double."""
    cols = _targets(df, columns, True, "median")
    if not cols:
        return df
    med = exact_quantiles(long_form(df, cols), ["column_name"], [0.5], names=["median"])
    fills = {}
    for c in cols:
        one = med.where(F.col("column_name") == c)
        fills[c] = F.coalesce(present_value(df, c).cast("double"), scalar(one, "median"))
    return _replace(df, fills)


def mode_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, mode)``: most frequent present value as text, ties to the smallest.

    Counting is a grouped aggregate with a map-side combine, so a column's
    values are never gathered in one buffer.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), present_value(df, c).alias("value"))
                      for c in columns])
    long = df.select(F.inline(cells)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("mode"))


def impute_mode(df: DataFrame, columns: Sequence[str] | str | None = None) -> DataFrame:
    """Fill missing values with the most frequent present value (ties: the smallest).

    Columns of one type are counted together in one grouped pass. A column
    with no present value is left unchanged.
    """
    cols = _targets(df, columns, False, "mode")
    if not cols:
        return df
    by_type: dict[str, list[str]] = {}
    for c in cols:
        by_type.setdefault(field(df, c).dataType.simpleString(), []).append(c)
    fills = {}
    for _, group in by_type.items():
        modes = mode_values(df, group)
        for c in group:
            one = modes.where(F.col("column_name") == c)
            fills[c] = F.coalesce(present_value(df, c), scalar(one, "mode"))
    return _replace(df, fills)


def drop_missing(df: DataFrame, columns: Sequence[str] | str | None = None) -> DataFrame:
    """Drop rows missing (NULL or NaN) in any of ``columns`` (default: any column)."""
    cols = list(df.columns) if columns is None else ([columns] if isinstance(columns, str) else list(columns))
    if not cols:
        return df
    cond = None
    for c in cols:
        m = missing(df, c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


# ---------------------------------------------------------------- duplicates


def count_duplicates(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows, duplicates (NULL and NaN compare equal)."""
    distinct = nan_to_null(df).distinct().agg(F.count(F.lit(1)).alias("d"))
    return (df.agg(F.count(F.lit(1)).alias("rows"))
            .select("rows", scalar(distinct, "d").alias("distinct_rows"))
            .withColumn("duplicates", F.col("rows") - F.col("distinct_rows")))


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Every member of every group of two or more equal rows, with the group size.

    Members of a group are identical (NaN returned as NULL), so groups are
    counted once with a map-side combine and each group is expanded back to
    its members; no row-level join or window over a hot group is needed.
    """
    clean = nan_to_null(df)
    groups = clean.groupBy(*[qcol(c) for c in clean.columns]).agg(F.count(F.lit(1)).alias(copies))
    repeated = groups.where(F.col(copies) > 1)
    return repeated.select(*[qcol(c) for c in clean.columns], F.col(copies),
                           F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))).alias("_member")
                           ).drop("_member")


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of equal rows (NULL and NaN compare equal).

    With ``subset``, rows equal on those columns count as copies; use it when
    the data guarantees that such rows agree everywhere, to shuffle less.
    """
    clean = nan_to_null(df)
    return clean.dropDuplicates(list(subset)) if subset else clean.dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (ties: any, as copies).

    A grouped ``max_by`` with partial aggregation, so a hot key is reduced on
    the map side before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[qcol(c) for c in others]).alias("_row")
    best = df.groupBy(qcol(key)).agg(F.max_by(packed, qcol(order)).alias("_row"))
    return best.select(qcol(key), *[F.col("_row").getField(c).alias(c) for c in others]).select(
        *[qcol(c) for c in df.columns])


# ---------------------------------------------------------------- outliers


def _fences(df: DataFrame, column: str, bounds, k: float):
    if bounds is not None:
        lo, hi = bounds
        return F.lit(lo).cast("double"), F.lit(hi).cast("double")
    return fence_scalars(df, column, k)


def find_outliers(df: DataFrame, column: str, bounds: tuple[float, float] | None = None,
                  k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the fences; missing is never an outlier."""
    lo, hi = _fences(df, column, bounds, k)
    v = present_value(df, column)
    return nan_to_null(df).where((v < lo) | (v > hi))


def clip_outliers(df: DataFrame, column: str, bounds: tuple[float, float] | None = None,
                  k: float = 1.5) -> DataFrame:
    """Clamp the column to the fences; missing stays missing; the column becomes double."""
    lo, hi = _fences(df, column, bounds, k)
    v = present_value(df, column).cast("double")
    clipped = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
    return _replace(nan_to_null(df), {column: clipped})


def drop_outliers(df: DataFrame, column: str, bounds: tuple[float, float] | None = None,
                  k: float = 1.5) -> DataFrame:
    """Remove rows outside the fences, keeping rows whose value is missing.

    The fences are computed once, before any row is removed.
    """
    lo, hi = _fences(df, column, bounds, k)
    v = present_value(df, column)
    return nan_to_null(df).where(~F.coalesce((v < lo) | (v > hi), F.lit(False)))


def outlier_counts(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """``(column_name, lower, upper, outliers)`` for every numeric column in one pass."""
    from tabwash.operators.stats import column_names, iqr_fences

    columns = list(columns) if columns is not None else numeric_columns(df)
    fences = iqr_fences(df, columns, k).select("column_name", "lower", "upper")
    values = long_form(df, columns)
    flagged = (values.join(F.broadcast(fences), "column_name")
               .groupBy("column_name")
               .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                    .alias("outliers")))
    names = column_names(df, columns)
    return (names.join(F.broadcast(fences), "column_name", "left")
            .join(F.broadcast(flagged), "column_name", "left")
            .orderBy("position")
            .select("column_name", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))
