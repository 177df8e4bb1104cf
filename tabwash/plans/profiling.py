"""Profiling jobs over the application table.

Each job takes the Spark session and the folder holding the Parquet tables
and returns a lazy DataFrame; ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.functions.columns import long_form, missing, present_value
from tabwash.operators import cleaning as C
from tabwash.operators import profile as P
from tabwash.operators import sketches as S
from tabwash.operators.convert import head, select_numeric
from tabwash.operators.quantiles import exact_quantiles
from tabwash.plans.loans import (
    APPLICATION_COLUMNS, CLEAN_APPLICATIONS_SQL, NAMES, NUMERIC, TEXT, TIMESTAMPS,
    sql_missing, sql_present,
)
from tabwash.session import read_table, run_dir


def applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applications")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def info_applications(spark: SparkSession, root: str) -> DataFrame:
    """Per column: name, position, type, present values; total rows."""
    return P.info(applications(spark, root))


INFO_APPLICATIONS_SQL = _union([
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {sql_missing(c)}) AS non_missing, count(*) AS total_rows FROM applications"
    for i, (c, t) in enumerate(APPLICATION_COLUMNS)])


def describe_numeric_applications(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column."""
    return P.describe_numeric(applications(spark, root))


DESCRIBE_NUMERIC_APPLICATIONS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
    f"quantile_cont(x, 0.75) AS p75, max(x) AS max "
    f"FROM (SELECT CAST({sql_present(c)} AS DOUBLE) AS x FROM applications) WHERE x IS NOT NULL"
    for c in NUMERIC])


def describe_datetime_applications(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, min, quartiles and max of the timestamp columns."""
    return P.describe_datetime(applications(spark, root))


DESCRIBE_DATETIME_APPLICATIONS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(x) AS count, "
    + ", ".join(f"make_timestamp(CAST(floor({e}) AS BIGINT)) AS {n}" for e, n in [
        ("avg(x)", "mean"), ("min(x)", "min"), ("quantile_cont(x, 0.25)", "p25"),
        ("quantile_cont(x, 0.5)", "p50"), ("quantile_cont(x, 0.75)", "p75"), ("max(x)", "max")])
    + f" FROM (SELECT epoch_us({c}) AS x FROM applications WHERE {c} IS NOT NULL)"
    for c in TIMESTAMPS])


def describe_categorical_applications(spark: SparkSession, root: str) -> DataFrame:
    """count, distinct values, most frequent value and its count for every text column."""
    return P.describe_categorical(applications(spark, root))


DESCRIBE_CATEGORICAL_APPLICATIONS_SQL = _union([
    f"SELECT * FROM (WITH v AS (SELECT {c} AS value FROM applications WHERE {c} IS NOT NULL), "
    f"g AS (SELECT value, count(*) AS n FROM v GROUP BY value) "
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM v) AS count, (SELECT count(*) FROM g) AS unique, "
    f"(SELECT value FROM g ORDER BY n DESC, value LIMIT 1) AS top, (SELECT max(n) FROM g) AS freq)"
    for c in TEXT])


def missing_counts_applications(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column and whether any exist."""
    return P.missing_counts(applications(spark, root))


MISSING_COUNTS_APPLICATIONS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {sql_missing(c)}) AS missing, "
    f"count(*) FILTER (WHERE {sql_missing(c)}) > 0 AS any_missing FROM applications"
    for c in NAMES])


def missing_map_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing cells per column for each calendar day of loading."""
    df = applications(spark, root)
    return P.missing_map(df, F.to_date("loaded_at"), "load_date")


MISSING_MAP_BY_DAY_SQL = _union([
    f"SELECT CAST(loaded_at AS DATE) AS load_date, '{c}' AS column_name, count(*) AS rows, "
    f"avg(CASE WHEN {sql_missing(c)} THEN 1.0 ELSE 0.0 END) AS missing_share "
    f"FROM applications GROUP BY 1"
    for c in NAMES])


def correlation_matrix_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r and pairwise-complete counts for every ordered pair of numeric columns."""
    return P.correlation_matrix(applications(spark, root))


CORRELATION_MATRIX_NUMERIC_SQL = _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN "
    f"{'1.0' if a == b else 'greatest(-1.0, least(1.0, corr(x, y)))'} END AS r, count(*) AS n "
    f"FROM (SELECT CAST({sql_present(a)} AS DOUBLE) AS x, CAST({sql_present(b)} AS DOUBLE) AS y "
    f"FROM applications) WHERE x IS NOT NULL AND y IS NOT NULL"
    for a in NUMERIC for b in NUMERIC])


def histogram_income(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of annual income with the automatic bin count."""
    return P.histogram(applications(spark, root), "annual_income")


HISTOGRAM_INCOME_SQL = """
WITH v AS (SELECT annual_income AS x FROM applications WHERE NOT isnan(annual_income)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
w AS (SELECT *, hi - lo AS rng,
             least(greatest(2.0 * (q3 - q1) / cbrt(n), (hi - lo) / sqrt(n) / 2.0),
                   (hi - lo) / (log2(n) + 1.0)) AS width FROM s WHERE n > 0),
b AS (SELECT *, CASE WHEN rng = 0 THEN 1 ELSE CAST(ceil(rng / width) AS INTEGER) END AS bins FROM w),
g AS (SELECT bin, lo + (bin - 1) * rng / bins AS lower, lo + bin * rng / bins AS upper, bins
      FROM (SELECT unnest(range(1, bins + 1)) AS bin, * FROM b))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR bin = bins)) AS count
FROM g
"""


def value_counts_branch(spark: SparkSession, root: str) -> DataFrame:
    """Applications per branch code exactly as written; NULL codes left out."""
    return P.value_counts(applications(spark, root), "branch_code")


VALUE_COUNTS_BRANCH_SQL = """
SELECT branch_code, count(*) AS n FROM applications WHERE branch_code IS NOT NULL GROUP BY branch_code
"""


def kde_income(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of annual income on 200 points from min to max."""
    return P.kde(applications(spark, root), "annual_income", 200)


KDE_INCOME_SQL = """
WITH v AS (SELECT annual_income AS x FROM applications WHERE NOT isnan(annual_income)),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
p AS (SELECT point, lo + (point - 1) * ((hi - lo) / 199) AS px, n, h
      FROM (SELECT unnest(range(1, 201)) AS point, * FROM h))
SELECT point, px AS x,
       sum(exp(-0.5 * ((px - x) / h) * ((px - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM p, v GROUP BY point, px, n, h
"""


def box_stats_income(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of annual income."""
    return P.box_stats(applications(spark, root), "annual_income")


BOX_STATS_INCOME_SQL = """
WITH v AS (SELECT annual_income AS x FROM applications WHERE NOT isnan(annual_income)),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT n, q1, median, q3,
       (SELECT min(x) FROM v WHERE x >= lo) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= hi) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < lo OR x > hi) AS outliers
FROM f
"""


def head_applications(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows ordered by application id, then load time."""
    return head(applications(spark, root), 5, ["application_id", "loaded_at"])


HEAD_APPLICATIONS_SQL = "SELECT * FROM applications ORDER BY application_id, loaded_at LIMIT 5"


def select_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the numeric columns, every row, NaN as NULL."""
    return select_numeric(applications(spark, root))


SELECT_NUMERIC_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{sql_present(c)} AS {c}" for c in NUMERIC) + " FROM applications"


def profile_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per branch code as written: rows, missing incomes, mean and median income.

    Medians per branch use the scalable exact quantiles; the branch table is
    not assumed small, so Spark chooses how to join it.
    """
    df = applications(spark, root)
    income = present_value(df, "annual_income")
    base = df.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing(df, "annual_income")).alias("income_missing"),
        F.avg(income).alias("income_mean"))
    values = df.select("branch_code", income.alias("value")).where(F.col("value").isNotNull())
    med = exact_quantiles(values, ["branch_code"], [0.5], names=["income_median"], small_keys=False)
    return base.join(med.drop("n"), base["branch_code"].eqNullSafe(med["branch_code"]), "left").select(
        base["branch_code"], "rows", "income_missing", "income_mean", "income_median")


PROFILE_BY_BRANCH_SQL = """
SELECT branch_code, count(*) AS rows,
       count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS income_missing,
       avg(annual_income) FILTER (WHERE NOT isnan(annual_income)) AS income_mean,
       quantile_cont(annual_income, 0.5) FILTER (WHERE NOT isnan(annual_income)) AS income_median
FROM applications GROUP BY branch_code
"""


def outlier_counts_all_numeric(spark: SparkSession, root: str) -> DataFrame:
    """IQR fences and outlier counts of every numeric column."""
    return C.outlier_counts(applications(spark, root))


OUTLIER_COUNTS_ALL_NUMERIC_SQL = _union([
    f"SELECT * FROM (WITH v AS (SELECT CAST({sql_present(c)} AS DOUBLE) AS x FROM applications), "
    f"q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL), "
    f"f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q) "
    f"SELECT '{c}' AS column_name, lower, upper, "
    f"(SELECT count(*) FROM v WHERE x < lower OR x > upper) AS outliers FROM f)"
    for c in NUMERIC])


def profile_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One line per column: type, rows, missing, distinct values, duplicate rows,
    numeric summary and IQR outlier count; written as a Parquet table."""
    df = applications(spark, root)
    info = P.info(df).select("column_name", "position", "data_type", F.col("total_rows").alias("rows"))
    miss = P.missing_counts(df).select("column_name", "missing")
    distinct = P.distinct_counts(df)
    dups = C.count_duplicates(df).select("duplicates").scalar()
    desc = P.describe_numeric(df).drop("count")
    outl = C.outlier_counts(df).select("column_name", "outliers")
    report = (info.join(miss, "column_name")
              .join(distinct, "column_name", "left")
              .join(desc, "column_name", "left")
              .join(outl, "column_name", "left")
              .orderBy("position")
              .select("column_name", "data_type", "rows", "missing",
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      dups.alias("duplicate_rows"),
                      "mean", "std", "min", "p25", "p50", "p75", "max", "outliers"))
    target = out or f"{run_dir(spark, 'profile_report')}/report"
    report.coalesce(1).write.parquet(target)
    return spark.read.parquet(target)


PROFILE_REPORT_SQL = f"WITH c AS ({CLEAN_APPLICATIONS_SQL}), dd AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS d FROM c) " + _union([
    f"SELECT * FROM (WITH v AS (SELECT {c} AS x FROM c WHERE {c} IS NOT NULL), "
    + (f"q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v) "
       if c in NUMERIC else "q AS (SELECT NULL AS q1, NULL AS q3) ")
    + f"SELECT '{c}' AS column_name, '{t}' AS data_type, (SELECT count(*) FROM c) AS rows, "
    f"(SELECT count(*) FROM c WHERE {c} IS NULL) AS missing, "
    f"(SELECT count(DISTINCT x) FROM v) AS distinct_values, (SELECT d FROM dd) AS duplicate_rows, "
    + (f"(SELECT avg(x) FROM v) AS mean, (SELECT stddev_samp(x) FROM v) AS std, "
       f"(SELECT CAST(min(x) AS DOUBLE) FROM v) AS min, (SELECT quantile_cont(x, 0.25) FROM v) AS p25, "
       f"(SELECT quantile_cont(x, 0.5) FROM v) AS p50, (SELECT quantile_cont(x, 0.75) FROM v) AS p75, "
       f"(SELECT CAST(max(x) AS DOUBLE) FROM v) AS max, "
       f"(SELECT count(*) FROM v, q WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers"
       if c in NUMERIC else
       "NULL AS mean, NULL AS std, NULL AS min, NULL AS p25, NULL AS p50, NULL AS p75, NULL AS max, "
       "NULL AS outliers")
    + " FROM q)"
    for c, t in APPLICATION_COLUMNS])


def approx_quartiles_income(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and sketch quartiles of annual income in one bounded-memory pass."""
    return S.approx_quartiles(applications(spark, root), "annual_income")


def approx_iqr_outliers_income(spark: SparkSession, root: str) -> DataFrame:
    """Fences from sketch quartiles of annual income, with the exact count outside."""
    return S.approx_iqr_outliers(applications(spark, root), "annual_income")


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct present values of every column."""
    return S.approx_distinct(applications(spark, root))


def approx_top_branches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent branch codes with bounded-memory count estimates."""
    return S.heavy_hitters(applications(spark, root), "branch_code", top=20)


def drift_by_load_month(spark: SparkSession, root: str) -> DataFrame:
    """Per load month: rows, and mean, median and missing share of income and loan amount."""
    columns = {"annual_income": "income", "loan_amount": "amount"}
    df = read_table(spark, root, "applications").select(
        F.trunc("loaded_at", "month").alias("load_month"), *columns)
    shares = df.groupBy("load_month").agg(F.count(F.lit(1)).alias("rows"), *[
        F.avg(missing(df, c).cast("double")).alias(f"{short}_missing_share") for c, short in columns.items()])
    middle = exact_quantiles(long_form(df, list(columns), keep=["load_month"]), ["load_month", "column_name"], [0.5],
                             names=["median"], extra={"mean": F.avg})
    wide = middle.groupBy("load_month").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col(x))).alias(f"{short}_{x}")
        for c, short in columns.items() for x in ("mean", "median")])
    return shares.join(wide, "load_month", "left").select(
        "load_month", "rows", *[f"{short}_{x}" for short in columns.values() for x in ("mean", "median", "missing_share")])


DRIFT_BY_LOAD_MONTH_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
                  CASE WHEN NOT isnan(annual_income) THEN annual_income END AS income,
                  CASE WHEN NOT isnan(loan_amount) THEN loan_amount END AS amount FROM applications)
SELECT load_month, count(*) AS rows,
       avg(income) AS income_mean, quantile_cont(income, 0.5) AS income_median,
       1 - count(income) / count(*) AS income_missing_share,
       avg(amount) AS amount_mean, quantile_cont(amount, 0.5) AS amount_median,
       1 - count(amount) / count(*) AS amount_missing_share
FROM a GROUP BY load_month
"""
