"""Cleaning jobs over the application table: fill, de-duplicate, fences, clip,
the flagship clean-and-describe job, CSV export and the change report.

Each job takes the Spark session and the folder holding the Parquet tables
and returns a lazy DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the tables; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.operators import cleaning as C
from tabwash.operators.profile import describe_numeric
from tabwash.operators.reports import change_report
from tabwash.plans.loans import APPLICATION_COLUMNS, CLEAN_APPLICATIONS_SQL, NAMES, sql_missing
from tabwash.session import materialize, read_table, run_dir
from tabwash.sources.csv_files import read_csv_table, write_csv_table

KEYS = ["application_id", "loaded_at"]


def applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applications")


# ------------------------------------------------------------------ fills

def impute_mean_income(spark: SparkSession, root: str) -> DataFrame:
    """Missing annual income replaced by the mean of present incomes."""
    df = applications(spark, root).select(*KEYS, "annual_income")
    return C.impute_mean(df, "annual_income")


IMPUTE_MEAN_INCOME_SQL = """
SELECT application_id, loaded_at,
       coalesce(CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END,
                (SELECT avg(annual_income) FROM applications WHERE NOT isnan(annual_income)))
         AS annual_income
FROM applications
"""


def impute_median_income(spark: SparkSession, root: str) -> DataFrame:
    """Missing annual income replaced by the interpolated median of present incomes."""
    df = applications(spark, root).select(*KEYS, "annual_income")
    return C.impute_median(df, "annual_income")


IMPUTE_MEDIAN_INCOME_SQL = """
SELECT application_id, loaded_at,
       coalesce(CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END,
                (SELECT quantile_cont(annual_income, 0.5) FROM applications
                 WHERE NOT isnan(annual_income))) AS annual_income
FROM applications
"""


def impute_mode_employment(spark: SparkSession, root: str) -> DataFrame:
    """Missing employment replaced by its most frequent exact text (ties: smallest)."""
    df = applications(spark, root).select(*KEYS, "employment")
    return C.impute_mode(df, "employment")


IMPUTE_MODE_EMPLOYMENT_SQL = """
SELECT application_id, loaded_at,
       coalesce(employment,
                (SELECT employment FROM applications WHERE employment IS NOT NULL
                 GROUP BY employment ORDER BY count(*) DESC, employment LIMIT 1)) AS employment
FROM applications
"""


def drop_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with both annual income and loan amount present."""
    df = applications(spark, root).select(*KEYS, "annual_income", "loan_amount")
    return C.drop_missing(df, ["annual_income", "loan_amount"])


DROP_MISSING_ROWS_SQL = """
SELECT application_id, loaded_at, annual_income, loan_amount FROM applications
WHERE NOT isnan(annual_income) AND NOT isnan(loan_amount)
"""

# ------------------------------------------------------------------ duplicates


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """rows, distinct rows and their difference, comparing all columns."""
    return C.count_duplicates(applications(spark, root))


COUNT_DUPLICATES_SQL = f"""
WITH c AS ({CLEAN_APPLICATIONS_SQL})
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS duplicates
FROM c
"""


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every group of equal rows, with its group size."""
    return C.duplicate_rows(applications(spark, root)).select(*KEYS, "copies")


DUPLICATE_ROWS_SQL = f"""
WITH c AS ({CLEAN_APPLICATIONS_SQL}),
g AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(NAMES)}) AS copies FROM c)
SELECT application_id, loaded_at, copies FROM g WHERE copies > 1
"""


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per group of equal rows (NULL and NaN equal), NaN returned as NULL."""
    return C.drop_duplicates(applications(spark, root))


DROP_DUPLICATES_SQL = f"WITH c AS ({CLEAN_APPLICATIONS_SQL}) SELECT DISTINCT * FROM c"

# ------------------------------------------------------------------ outliers


def iqr_bounds_income(spark: SparkSession, root: str) -> DataFrame:
    """q1, q3, IQR and the 1.5 IQR fences of annual income."""
    from tabwash.operators.stats import iqr_fences, scalar

    df = applications(spark, root)
    fences = iqr_fences(df, ["annual_income"])
    return spark.range(1).select(*[scalar(fences, c).alias(c)
                                   for c in ("q1", "q3", "iqr", "lower", "upper")])


IQR_BOUNDS_INCOME_SQL = """
WITH q AS (SELECT quantile_cont(annual_income, 0.25) AS q1, quantile_cont(annual_income, 0.75) AS q3
           FROM applications WHERE NOT isnan(annual_income))
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

_FENCES_SQL = """
WITH q AS (SELECT quantile_cont(annual_income, 0.25) AS q1, quantile_cont(annual_income, 0.75) AS q3
           FROM applications WHERE NOT isnan(annual_income)),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
a AS (SELECT application_id, loaded_at,
             CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS annual_income
      FROM applications)
"""


def find_outliers_income(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose annual income is strictly outside the fences."""
    df = applications(spark, root).select(*KEYS, "annual_income")
    return C.find_outliers(df, "annual_income")


FIND_OUTLIERS_INCOME_SQL = _FENCES_SQL + """
SELECT application_id, loaded_at, annual_income FROM a, b
WHERE annual_income < lo OR annual_income > hi
"""


def clip_outliers_income(spark: SparkSession, root: str) -> DataFrame:
    """Annual income clamped to the fences; missing stays missing."""
    df = applications(spark, root).select(*KEYS, "annual_income")
    return C.clip_outliers(df, "annual_income")


CLIP_OUTLIERS_INCOME_SQL = _FENCES_SQL + """
SELECT application_id, loaded_at,
       CASE WHEN annual_income < lo THEN lo WHEN annual_income > hi THEN hi ELSE annual_income END
         AS annual_income
FROM a, b
"""


def drop_outliers_income(spark: SparkSession, root: str) -> DataFrame:
    """Rows without an income outlier; rows with missing income are kept."""
    df = applications(spark, root).select(*KEYS, "annual_income")
    return C.drop_outliers(df, "annual_income")


DROP_OUTLIERS_INCOME_SQL = _FENCES_SQL + """
SELECT application_id, loaded_at, annual_income FROM a, b
WHERE annual_income IS NULL OR (annual_income >= lo AND annual_income <= hi)
"""

# ------------------------------------------------------------------ whole cleaning job


def clean_applications(df: DataFrame) -> DataFrame:
    """De-duplicate, fill income gaps with the median, clip income to the IQR fences.

    The de-duplicated table is written once to the checkpoint folder: the
    median, the fences and the clipped rows all read it, so the shuffle that
    removes duplicates runs once.
    """
    deduped = materialize(C.drop_duplicates(df))
    filled = C.impute_median(deduped, "annual_income")
    return C.clip_outliers(filled, "annual_income")


def clean_income_flagship(spark: SparkSession, root: str) -> DataFrame:
    """Describe annual income after de-duplication, median fill and clipping.

    One row: count, clipped (values changed by the clamp), mean, sample std,
    min, interpolated quartiles, max.
    """
    df = applications(spark, root)
    deduped = materialize(C.drop_duplicates(df).select("annual_income"))
    filled = C.impute_median(deduped, "annual_income").select(
        F.col("annual_income").alias("x"), F.col("annual_income"))
    # The clipped column is described by several passes; writing it once keeps
    # those passes from recomputing the median and the fences each time.
    clipped = materialize(C.clip_outliers(filled, "annual_income"))
    changed = clipped.agg(F.count_if(F.col("annual_income") != F.col("x")).alias("clipped"))
    desc = describe_numeric(clipped.select("annual_income"))
    return desc.select(
        F.col("count").cast("bigint").alias("count"),
        changed.select("clipped").scalar().alias("clipped"),
        "mean", "std", "min", "p25", "p50", "p75", "max")


_CLEANED_SQL = f"""
WITH c AS ({CLEAN_APPLICATIONS_SQL}),
d AS (SELECT DISTINCT * FROM c),
m AS (SELECT quantile_cont(annual_income, 0.5) AS med FROM d),
f AS (SELECT * REPLACE (coalesce(annual_income, (SELECT med FROM m)) AS annual_income) FROM d),
q AS (SELECT quantile_cont(annual_income, 0.25) AS q1, quantile_cont(annual_income, 0.75) AS q3 FROM f),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
k AS (SELECT f.* REPLACE (CASE WHEN annual_income < lo THEN lo WHEN annual_income > hi THEN hi
                               ELSE annual_income END AS annual_income),
             f.annual_income AS _before
      FROM f, b)
"""

CLEAN_INCOME_FLAGSHIP_SQL = _CLEANED_SQL + """
SELECT count(annual_income) AS count,
       count(*) FILTER (WHERE annual_income <> _before) AS clipped,
       avg(annual_income) AS mean, stddev_samp(annual_income) AS std, min(annual_income) AS min,
       quantile_cont(annual_income, 0.25) AS p25, quantile_cont(annual_income, 0.5) AS p50,
       quantile_cont(annual_income, 0.75) AS p75, max(annual_income) AS max
FROM k
"""


def clean_and_export_applications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaned table, written as CSV files with a header under ``out``.

    Returns the cleaned rows (all columns). The written folder reads back to
    the same rows with :func:`tabwash.sources.csv_files.read_csv_table`.
    """
    df = applications(spark, root)
    cleaned = clean_applications(df)
    target = out or f"{run_dir(spark, 'clean_and_export')}/applications_csv"
    write_csv_table(cleaned, target, keep_empty_strings=True)
    return read_csv_table(spark, target, cleaned.schema, keep_empty_strings=True)


CLEAN_AND_EXPORT_APPLICATIONS_SQL = _CLEANED_SQL + f"SELECT {', '.join(NAMES)} FROM k"


def export_applications_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the application table as CSV with a header and read it back.

    Missing values become empty fields, so NaN and empty strings come back
    as NULL; everything else round-trips exactly, microseconds included.
    """
    df = applications(spark, root)
    target = out or f"{run_dir(spark, 'export_applications')}/applications_csv"
    write_csv_table(df, target)
    return read_csv_table(spark, target, df.schema)


EXPORT_APPLICATIONS_CSV_SQL = (
    "SELECT " + ", ".join(
        (f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" if t == "string"
         else (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if t == "double" else c))
        for c, t in APPLICATION_COLUMNS)
    + " FROM applications"
)


def change_report_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing values and types per column before and after the cleaning job."""
    before = applications(spark, root)
    after = clean_applications(before)
    return change_report(before, after)


CHANGE_REPORT_CLEANING_SQL = _CLEANED_SQL + ", ".join([""] + [
    f"u{i} AS (SELECT '{c}' AS column_name, "
    f"(SELECT count(*) FROM applications) AS rows_before, (SELECT count(*) FROM k) AS rows_after, "
    f"(SELECT count(*) FROM applications WHERE {sql_missing(c)}) AS missing_before, "
    f"(SELECT count(*) FROM k WHERE {sql_missing(c)}) AS missing_after, "
    f"'{t}' AS type_before, '{t}' AS type_after)"
    for i, (c, t) in enumerate(APPLICATION_COLUMNS)
]) + " " + " UNION ALL ".join(f"SELECT * FROM u{i}" for i in range(len(NAMES)))

__all__ = [
    "impute_mean_income", "impute_median_income", "impute_mode_employment", "drop_missing_rows",
    "count_duplicates", "duplicate_rows", "drop_duplicates", "iqr_bounds_income",
    "find_outliers_income", "clip_outliers_income", "drop_outliers_income",
    "clean_income_flagship", "clean_and_export_applications", "export_applications_csv",
    "change_report_cleaning", "clean_applications",
]
