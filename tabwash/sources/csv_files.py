"""CSV folders: write a table with a header and read it back with its schema.

The writer produces one file per partition (parallel, no single writer),
quotes fields holding commas, quotes or line breaks with doubled quotes, and
writes missing values (NULL, NaN) as empty fields. Timestamps keep
microseconds. Reading uses the declared schema, never inference.

Empty text is written either as an empty field too (``keep_empty_strings=False``,
so it reads back as NULL) or as ``""`` so that it reads back as empty text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwash.functions.columns import nan_to_null, qcol

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": _TS + "XXX",
    "timestampNTZFormat": _TS,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A text that never occurs in a cell, so only an unquoted empty field is NULL.
_NULL_MARK = "\u0000"


def write_csv_table(df: DataFrame, path: str, keep_empty_strings: bool = False,
                    mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a folder of CSV files with a header row, one folder per value of ``partition_by``."""
    (nan_to_null(df).write.mode(mode).partitionBy(*partition_by)
     .options(**_COMMON)
     .option("nullValue", "")
     .option("emptyValue", '""' if keep_empty_strings else "")
     .option("lineSep", "\n")
     .csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   keep_empty_strings: bool = False) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv_table` with a declared schema.

    Quoted fields may span lines, so each file is read whole (files are split
    by the writer's partitioning instead). Malformed rows fail the read.
    """
    return (spark.read.options(**_COMMON)
            .option("nullValue", _NULL_MARK if keep_empty_strings else "")
            .option("emptyValue", "")
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))


def read_csv(spark: SparkSession, paths, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header into a typed table.

    Every field is read as text, missing-value tokens become NULL, then each
    column gets the narrowest of long, boolean, double or string that fits all
    its present values (one aggregate decides all columns). Quoted line breaks
    need ``multi_line=True``, which reads each file whole instead of in splits.

    Each file is read by its own header, and columns of one name are put together;
    those that a file lacks are NULL. A blank name becomes ``Unnamed: <position>``
    and a repeated one gets a number. Short rows end in NULLs; a row with more
    fields than its header fails the read.
    """
    from tabwash.functions.parsing import missing_token
    from tabwash.operators.convert import apply_inferred_types, infer_types
    from tabwash.sources.uploads import header_names

    options = {"escape": '"', "multiLine": multi_line, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": _NULL_MARK, "emptyValue": "", "columnNameOfCorruptRecord": "_odd"}
    # One row for each different first line; only the first split of a file holds one.
    lines = spark.read.text(paths).where("_metadata.file_block_start = 0")
    first = lines.select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"))
    first = first.groupBy("path").agg(F.min_by("value", "at").alias("line"))
    headers = first.groupBy("line").agg(F.array_sort(F.collect_list("path")).alias("paths")).orderBy(F.col("paths")[0]).collect()

    def read(paths: list[str]) -> DataFrame:
        header = spark.read.options(**options).csv(paths[0]).first()
        names = header_names([(h or "").removeprefix("\ufeff") for h in header or []])
        fields = [T.StructField(f"_{i}", T.StringType()) for i in range(len(names))] + [T.StructField("_odd", T.StringType())]
        raw = spark.read.options(**options, header=True).schema(T.StructType(fields)).csv(paths)
        # Rows of another length than the header come with their text; outside of quotes, commas part the fields.
        more = F.regexp_count(F.regexp_replace("_odd", '"[^"]*"', ""), F.lit(",")) >= len(names)
        message = F.concat(F.lit("a row has more fields than the header in "), F.input_file_name())
        return raw.select([F.when(more, F.raise_error(message)).otherwise(missing_token(F.col(f"_{i}"))).alias(c) for i, c in enumerate(names)])

    text = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [read(list(map(unquote, h["paths"]))) for h in headers])
    types = {r.column_name: r.inferred_type for r in infer_types(text).collect()}
    return apply_inferred_types(text, types)
