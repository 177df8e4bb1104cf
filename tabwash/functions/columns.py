"""Column helpers shared by every operator: quoting, missing values, types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.FloatType, T.DoubleType)


def qcol(name: str) -> Column:
    """Column by exact name, safe for dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise ValueError(f"no column named {name!r}; columns are {df.columns}")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def is_numeric(dtype: T.DataType) -> bool:
    """Numbers count as numeric; booleans, text and timestamps do not."""
    return isinstance(dtype, T.NumericType)


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def temporal_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_temporal(f.dataType)]


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is missing: NULL, or NaN in a floating column."""
    c = qcol(name)
    if is_floating(field(df, name).dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value with NaN turned into NULL (identity for non-floating columns)."""
    c = qcol(name)
    if is_floating(field(df, name).dataType):
        return F.nanvl(c, F.lit(None).cast(field(df, name).dataType))
    return c


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column, keeping names and order."""
    if not any(is_floating(f.dataType) for f in df.schema.fields):
        return df
    return df.select([present_value(df, f.name).alias(f.name) for f in df.schema.fields])


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type, e.g. ``bigint``, ``double``, ``timestamp_ntz``."""
    return dtype.simpleString()


def as_double(df: DataFrame, name: str) -> Column:
    """Numeric or temporal value as a double for statistics; NaN becomes NULL.

    Timestamps become microseconds since the epoch, dates days since the epoch.
    """
    dtype = field(df, name).dataType
    c = qcol(name)
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_micros(c).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def long_form(df: DataFrame, columns: list[str], value: str = "value",
              name: str = "column_name", keep: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` (numeric or temporal) to ``(keep..., column_name, value double)``.

    Missing values (NULL, NaN) are dropped, so every row is a present value.
    """
    keep = keep or []
    if not columns:
        schema = ", ".join([f"`{k}` {field(df, k).dataType.simpleString()}" for k in keep]
                           + [f"{name} string", f"{value} double"])
        return df.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[F.struct(F.lit(c).alias(name), as_double(df, c).alias(value)) for c in columns])
    out = df.select(*[qcol(k) for k in keep], F.inline(pairs))
    return out.where(F.col(value).isNotNull())


_DAY_MICROS = 86_400_000_000


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, independent of time zone."""
    return (F.unix_date(F.to_date(c)).cast("bigint") * _DAY_MICROS
            + F.hour(c).cast("bigint") * 3_600_000_000
            + F.minute(c).cast("bigint") * 60_000_000
            + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint"))


def micros_to_ntz(m: Column) -> Column:
    """Inverse of :func:`ntz_micros`: whole microseconds to a ``timestamp_ntz``."""
    m = m.cast("bigint")
    days = F.floor(m / F.lit(_DAY_MICROS)).cast("int")
    rest = m - days.cast("bigint") * _DAY_MICROS
    return (F.date_from_unix_date(days).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                 (rest / F.lit(1_000_000)).cast("decimal(18,6)")))
