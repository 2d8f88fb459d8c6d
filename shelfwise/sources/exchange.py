"""Exchange of store tables with other systems as CSV or JSON files, without loss.

CSV files have a header and hold lists as JSON text; JSON files hold one
record per line.  Times are written as text without a zone, to the
microsecond, so the session's time zone plays no part.  Files are compressed
with gzip, as their text repeats itself, JSON above all.  One file is read by
one task; the export writes one file per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import RAW_SCHEMAS

#: Quotes inside a value are doubled, spaces around it stay, and "" is empty text while nothing at all is null.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

#: What the reader puts for "" until the columns are decoded, as it would take "" itself for null.
EMPTY_TEXT = "\ue000empty\ue000"


def export_table(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` as gzipped ``csv`` or ``json`` files below ``path``, which must not exist yet."""
    if fmt not in ("csv", "json"):
        raise ValueError("fmt must be 'csv' or 'json'")

    def encoded(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            return (F.to_json(value) if fmt == "csv" else value).alias(field.name)
        return (value if fmt == "json" and isinstance(field.dataType, (T.NumericType, T.BooleanType))
                else value.cast("string")).alias(field.name)

    rows = df.select([encoded(f) for f in df.schema.fields])
    rows.write.format(fmt).option("compression", "gzip").options(**(CSV_OPTIONS if fmt == "csv" else {})).save(path)


def load_table(spark: SparkSession, path: str, fmt: str, table: str, columns: list[str] | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Load an export of one of the store tables, with its fixed column types.

    ``columns`` picks columns and ``where`` filters rows; the filter may use
    columns that are not picked.
    """
    fields = RAW_SCHEMAS[table].fields
    if fmt == "csv":
        raw = spark.read.options(**(CSV_OPTIONS | {"emptyValue": EMPTY_TEXT, "multiLine": "true"})).csv(path)

        def decoded(f: T.StructField) -> Column:
            value = F.col(f.name)
            if isinstance(f.dataType, T.ArrayType):
                return F.from_json(value, f.dataType.simpleString())
            return F.when(value == EMPTY_TEXT, "").otherwise(value).cast(f.dataType)
    else:
        plain = (T.NumericType, T.BooleanType, T.ArrayType)
        raw = spark.read.schema(T.StructType([
            T.StructField(f.name, f.dataType if isinstance(f.dataType, plain) else T.StringType()) for f in fields
        ])).json(path)

        def decoded(f: T.StructField) -> Column:
            return F.col(f.name).cast(f.dataType)

    rows = raw.select([decoded(f).alias(f.name) for f in fields])
    if where is not None:
        rows = rows.where(where)
    return rows.select(columns) if columns else rows
