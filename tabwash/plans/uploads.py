"""Upload jobs: parse CSV and Excel uploads, check headers, infer types,
score file quality, recognise re-uploads and load one canonical record table.

Parsing runs once per file on the executors; everything after it is Spark SQL
over long-form cells, partitioned by file, so the work grows with the number
and size of uploads and never passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.functions.parsing import (
    BOOLEAN_TOKENS, is_float_text, is_int_text, parse_float, parse_int, parse_iso_date, trimmed,
)
from tabwash.functions.columns import long_form, numeric_columns, qcol
from tabwash.operators.convert import guess_dates
from tabwash.operators.stats import iqr_fences
from tabwash.session import materialize, read_table, run_dir
from tabwash.sources import uploads as U
from tabwash.sources import workbooks as W
from tabwash.sources.csv_files import write_csv_table

CELL_COLUMNS = ["file_id", "row_no", "column_no", "column_name", "value"]


def upload_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_csv_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every readable upload as long-form cells; unreadable files quarantined.

    Writes ``cells`` and ``quarantine`` tables under ``out`` and returns the
    cells. The parse runs once: its output is written before being split.
    """
    out = out or run_dir(spark, "ingest_csv_uploads")
    parsed = _write(U.parse_uploads(upload_files(spark, root)), f"{out}/_parsed")
    _write(U.quarantine(parsed), f"{out}/quarantine")
    return _write(U.cells(parsed), f"{out}/cells")


def ingest_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First-sheet cells of every workbook, typed; corrupt workbooks quarantined."""
    out = out or run_dir(spark, "ingest_workbooks")
    decoded = _write(W.decode_workbooks(read_table(spark, root, "workbooks")), f"{out}/_decoded")
    _write(W.workbook_quarantine(decoded), f"{out}/quarantine")
    return _write(W.workbook_cells(decoded), f"{out}/cells")


def header_report(heads: DataFrame, column_map: DataFrame) -> DataFrame:
    """Per file and header position of ``heads`` (``file_id, column_no, source_name``): canonical name and type, and validity.

    A header is invalid when no spelling matches it exactly, or when another
    position of the same file maps to the same canonical name. The spelling
    table is a fixed dictionary, so it is broadcast.
    """
    spell = F.broadcast(column_map.select("source_name", "target_name", "target_type"))
    mapped = heads.join(spell, "source_name", "left")
    per_target = (mapped.where(F.col("target_name").isNotNull())
                  .groupBy("file_id", "target_name").agg(F.count(F.lit(1)).alias("_uses")))
    return (mapped.join(per_target, ["file_id", "target_name"], "left")
            .select("file_id", "column_no", "source_name", "target_name", "target_type",
                    (F.col("target_name").isNotNull() & (F.col("_uses") == 1)).alias("valid")))


def map_upload_headers(spark: SparkSession, root: str) -> DataFrame:
    """Validate every readable upload's header against the known spellings."""
    parsed = U.parse_uploads(upload_files(spark, root))
    return header_report(materialize(U.headers(parsed)), read_table(spark, root, "column_map"))


def infer_cell_types(cells: DataFrame) -> DataFrame:
    """Narrowest of long, boolean, double, string per file and column of text cells."""
    v = F.col("value")
    return (cells.groupBy("file_id", "column_no", "column_name")
            .agg(F.count(v).alias("present_values"),
                 F.bool_and(is_int_text(v)).alias("_l"),
                 F.bool_and(v.isin(BOOLEAN_TOKENS)).alias("_b"),
                 F.bool_and(is_float_text(v)).alias("_d"))
            .select("file_id", "column_name",
                    F.when(F.col("present_values") == 0, F.lit("double"))
                    .when(F.col("_l"), F.lit("long")).when(F.col("_b"), F.lit("boolean"))
                    .when(F.col("_d"), F.lit("double")).otherwise(F.lit("string")).alias("inferred_type"),
                    "present_values"))


def infer_upload_types(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type and present count of every column of every readable upload."""
    return infer_cell_types(U.cells(U.parse_uploads(upload_files(spark, root))))


def quality_scorecard(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """One line per upload: status, rows, columns, short rows, missing cells, duplicate rows.

    Duplicate data rows are found by grouping each file's rows on the ordered
    list of their fields, so identical rows meet in one group per file.
    """
    cells = U.cells(parsed)
    per_file = cells.groupBy("file_id").agg(F.count_if(F.col("value").isNull()).alias("missing_cells"))
    rows = (cells.groupBy("file_id", "row_no")
            .agg(F.sort_array(F.collect_list(F.struct("column_no", "value"))).alias("_fields")))
    dups = (rows.groupBy("file_id", "_fields").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("file_id").agg(F.sum(F.col("_n") - 1).alias("duplicate_rows")))
    summary = U.file_summaries(parsed)
    return (files.select("file_id")
            .join(summary, "file_id", "left")
            .join(per_file, "file_id", "left")
            .join(dups, "file_id", "left")
            .select("file_id",
                    F.when(F.col("columns").isNull(), F.lit("unreadable")).otherwise(F.lit("ok")).alias("status"),
                    F.col("data_rows").cast("bigint").alias("data_rows"),
                    F.col("columns").cast("int").alias("columns"),
                    F.col("short_rows").cast("bigint").alias("short_rows"),
                    F.when(F.col("columns").isNotNull(), F.coalesce("missing_cells", F.lit(0)))
                    .cast("bigint").alias("missing_cells"),
                    F.when(F.col("columns").isNotNull(), F.coalesce("duplicate_rows", F.lit(0)))
                    .cast("bigint").alias("duplicate_rows")))


def upload_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Quality line per uploaded CSV file."""
    files = upload_files(spark, root)
    return quality_scorecard(materialize(U.parse_uploads(files)), files)


def first_uploads(files: DataFrame) -> DataFrame:
    """``(file_id, first_file_id, repeat)``: the earliest upload of identical bytes.

    Files are grouped on a SHA-256 of their bytes plus their length; the group
    table (one row per distinct content) is joined back, and AQE splits the
    join if one content was uploaded very many times.
    """
    keyed = files.select("file_id", "uploaded_at", F.sha2("content", 256).alias("_h"),
                         F.length("content").alias("_len"))
    first = (keyed.groupBy("_h", "_len")
             .agg(F.min(F.struct("uploaded_at", "file_id")).getField("file_id").alias("first_file_id")))
    return (keyed.join(first, ["_h", "_len"])
            .select("file_id", "first_file_id", (F.col("file_id") != F.col("first_file_id")).alias("repeat")))


def dedupe_reuploads(spark: SparkSession, root: str) -> DataFrame:
    """Point each upload to the first upload of the same bytes."""
    return first_uploads(upload_files(spark, root))


DEDUPE_REUPLOADS_SQL = """
WITH g AS (SELECT content, first(file_id ORDER BY uploaded_at, file_id) AS first_file_id
           FROM upload_files GROUP BY content)
SELECT u.file_id, g.first_file_id, u.file_id <> g.first_file_id AS repeat
FROM upload_files u JOIN g ON u.content = g.content
"""


def canonical_records(heads: DataFrame, cells: DataFrame, column_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of files whose headers are all valid, and the rejected files.

    Returns ``(records, rejected)``. Records have one column per canonical name
    (NULL where the file lacks it); values convert by the canonical type after
    trimming: ``int`` sign and digits, ``float`` decimal or exponent number,
    ``datetime`` a real ``yyyy-MM-dd`` date at midnight, ``str`` unchanged.
    The canonical names come from the spelling dictionary (a fixed, small
    table) and become the record schema.
    """
    targets = [(r.target_name, r.target_type) for r in
               column_map.select("target_name", "target_type", F.monotonically_increasing_id().alias("_o"))
               .groupBy("target_name", "target_type").agg(F.min("_o").alias("_o"))
               .orderBy("_o").collect()]
    report = header_report(heads, column_map)
    bad = report.groupBy("file_id").agg(F.count_if(~F.col("valid")).alias("_bad")).where(F.col("_bad") > 0)
    rejected = bad.select("file_id", F.concat(F.lit("invalid headers: "), F.col("_bad").cast("string"))
                          .alias("reason"))
    cells = cells.join(bad.select("file_id"), "file_id", "left_anti")
    named = cells.join(report.select("file_id", "column_no", "target_name"), ["file_id", "column_no"])
    wide = (named.groupBy("file_id", "row_no")
            .pivot("target_name", [t for t, _ in targets])
            .agg(F.first("value")))

    def conv(name: str, kind: str):
        v = F.col(f"`{name}`")
        if kind == "int":
            return parse_int(v)
        if kind == "float":
            return parse_float(v, allow_infinity=False)
        if kind == "datetime":
            return parse_iso_date(trimmed(v))
        return v

    records = wide.select("file_id", "row_no", *[conv(t, k).alias(t) for t, k in targets])
    return records, rejected


def load_files(files: DataFrame, source: str, column_map: DataFrame, out: str) -> DataFrame:
    """Parse ``files`` (``file_id, content``) of one kind, ``csv`` or ``xlsx``, and write their typed records to ``out/records``.

    Unreadable files and files with invalid headers go to ``out/quarantine``
    with the reason.
    """
    if source == "csv":
        parsed = _write(U.parse_uploads(files), f"{out}/_parsed")
        heads, cells, unreadable = U.headers(parsed), U.cells(parsed), U.quarantine(parsed)
    else:
        parsed = _write(W.decode_workbooks(files), f"{out}/_parsed")
        heads, cells, unreadable = W.workbook_headers(parsed), W.text_cells(parsed), W.workbook_quarantine(parsed)
    records, rejected = canonical_records(heads, cells, column_map)
    _write(unreadable.unionByName(rejected), f"{out}/quarantine")
    return _write(records, f"{out}/records")


def load_uploads_canonical(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse uploads, map headers, convert values and write one typed record table."""
    return load_files(upload_files(spark, root), "csv", read_table(spark, root, "column_map"), out or run_dir(spark, "load_uploads_canonical"))


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path)`` of the files without content under ``folder``, which Spark's own readers pass over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found, folders = [], [path]
    while folders:
        # Unlike listFiles, this does not look up each file's owner, which takes milliseconds on some stores.
        for entry in store.listStatus(folders.pop()):
            if entry.isDirectory():
                folders.append(entry.getPath())
            elif entry.getLen() == 0:
                found.append((entry.getPath().toString(),))
    return spark.createDataFrame(found, "path string")


def load_upload_folder(spark: SparkSession, folder: str, column_map: DataFrame, file_id: F.Column | None = None,
                       out: str | None = None) -> DataFrame:
    """Read every CSV and Excel file under ``folder`` and write one typed record table.

    The extension tells a file's kind. Each file is read by its own header and
    is either loaded or listed in ``out/quarantine`` with its path and the
    reason; so are files of other kinds, which are not opened. ``file_id``
    makes a file's number from its ``path``; by default it is a hash of it.
    """
    out = out or run_dir(spark, "load_upload_folder")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    found = found.withColumn("source", F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))).withColumn(
        "file_id", F.xxhash64("path") if file_id is None else file_id)
    names = materialize(found.select("source", "file_id", "path"))
    refused = names.where("source not in ('csv', 'xlsx')").select("path", F.lit("neither .csv nor .xlsx").alias("reason")).unionByName(
        empty_files(spark, folder).select("path", F.lit("empty file").alias("reason")))
    loaded = []
    for source in ("csv", "xlsx"):
        of_kind = F.col("source") == source
        records = load_files(found.where(of_kind), source, column_map, f"{out}/{source}")
        loaded.append(records.select(F.lit(source).alias("source"), "*"))
        reasons = spark.read.parquet(f"{out}/{source}/quarantine")
        refused = refused.unionByName(names.where(of_kind).join(reasons, "file_id").select("path", "reason"))
    _write(refused, f"{out}/quarantine")
    return _write(loaded[0].unionByName(loaded[1]), f"{out}/records")


def missing_share_by_upload(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded upload and canonical column: data rows and the share missing after loading.

    Shows which uploads bring the gaps: a column the file lacks counts as
    fully missing, as do values the conversion could not read.
    """
    records = load_uploads_canonical(spark, root)
    columns = [c for c in records.columns if c not in ("file_id", "row_no")]
    cells = records.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), qcol(c).isNull().alias("_missing"))
        for c in columns])))
    return cells.groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("_missing").cast("double")).alias("missing_share"))


def load_workbooks_canonical(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode workbooks, map headers, convert values and write one typed record table.

    A record is a sheet row with any cell.
    """
    return load_files(read_table(spark, root, "workbooks"), "xlsx", read_table(spark, root, "column_map"),
                      out or run_dir(spark, "load_workbooks_canonical"))


def outliers_by_upload(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded upload and numeric column: values outside the upload's own IQR fences, and
    outside those of all uploads together, which shows files that are extreme as a whole."""
    records = load_uploads_canonical(spark, root)
    columns = [c for c in numeric_columns(records) if c not in ("file_id", "row_no")]
    values = records.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    overall = iqr_fences(records, columns).select(
        "column_name", F.col("lower").alias("_low"), F.col("upper").alias("_high"))
    # An upload was parsed in one task, so its quartiles fit in one too.
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)))
    own = values.groupBy("file_id", "column_name").agg(q.alias("_q")).select(
        "file_id", "column_name", (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("lower"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("upper"))
    v = F.col("value")
    return (values.join(own, ["file_id", "column_name"]).join(F.broadcast(overall), "column_name", "left")
            .groupBy("file_id", "column_name").agg(
                F.count("value").alias("present"), F.first("lower").alias("lower"), F.first("upper").alias("upper"),
                F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"),
                F.count_if((v < F.col("_low")) | (v > F.col("_high"))).alias("outliers_overall")))


def clean_records(records: DataFrame, upload: list[str], columns: list[str]) -> DataFrame:
    """Clean each upload on its own: drop repeated records, then fill and clip ``columns``.

    Of records equal in all but ``row_no`` the first stays. Gaps take the
    median of the upload's remaining values, then values are clipped to the
    IQR fences of the filled column; a column without values stays empty.
    """
    rest = [c for c in records.columns if c != "row_no"]
    kept = materialize(records.groupBy(*rest).agg(F.min("row_no").alias("row_no")))
    medians = kept.groupBy(*upload).agg(*[F.percentile(c, F.lit(0.5)).alias(f"_m_{c}") for c in columns])
    filled = kept.join(medians, upload).withColumns({c: F.coalesce(c, f"_m_{c}") for c in columns})
    quarters = F.array(F.lit(0.25), F.lit(0.75))
    fences = filled.groupBy(*upload).agg(*[F.percentile(c, quarters).alias(f"_q_{c}") for c in columns])

    def clipped(c: str) -> F.Column:
        low, high = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        reach = 1.5 * (high - low)
        return F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), low - reach), high + reach))

    return filled.join(fences, upload).withColumns({c: clipped(c) for c in columns}).select(*records.columns)


def clean_each_upload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every CSV and Excel upload, clean each on its own, and write one cleaned CSV per upload.

    The files lie in ``cleaned/source=<csv or xlsx>/file_id=<id>`` under
    ``out``; the loads beside them hold the quarantined uploads with reasons.
    """
    out = out or run_dir(spark, "clean_each_upload")
    loaded = [load(spark, root, f"{out}/{source}").select(F.lit(source).alias("source"), "*")
              for source, load in (("csv", load_uploads_canonical), ("xlsx", load_workbooks_canonical))]
    upload = ["source", "file_id"]
    cleaned = materialize(clean_records(loaded[0].unionByName(loaded[1]), upload, ["annual_income", "loan_amount"]))
    by_upload = cleaned.repartition(*upload).sortWithinPartitions(*upload, "row_no")
    write_csv_table(by_upload, f"{out}/cleaned", keep_empty_strings=True, partition_by=upload)
    return cleaned


def convert_upload_dates(spark: SparkSession, root: str, errors: str = "coerce") -> DataFrame:
    """Convert the date columns of every upload in the format that each column's first value has.

    Values in another format become NULL, or fail the job with ``errors='raise'``.
    """
    parsed = materialize(U.parse_uploads(upload_files(spark, root)))
    dates = header_report(U.headers(parsed), read_table(spark, root, "column_map")).where("target_type = 'datetime'")
    cells = U.cells(parsed).join(dates.select("file_id", "column_no"), ["file_id", "column_no"])
    return guess_dates(cells, ["file_id", "column_no"], "row_no", errors).select(
        "file_id", "row_no", "column_no", "value", "converted")
