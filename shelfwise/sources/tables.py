"""Fixed schemas of the raw store tables, readers and writers.

Raw tables are read with a fixed schema, never inferred, so a malformed file
fails loudly instead of changing column types.  Parquet reads keep Spark's
filter pushdown and column pruning: callers select and filter after reading
and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("diet_type", T.StringType()),
        T.StructField("allergies", T.StringType()),
        T.StructField("prefers_discount", T.BooleanType()),
        T.StructField("location_lat", T.DecimalType(10, 7)),
        T.StructField("location_lon", T.DecimalType(10, 7)),
        T.StructField("preferred_categories", T.ArrayType(T.StringType())),
        T.StructField("last_purchase_date", T.DateType()),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("diet_type", T.StringType()),
        T.StructField("allergens", T.ArrayType(T.StringType())),
        T.StructField("shelf_life_days", T.IntegerType()),
        T.StructField("weight_grams", T.IntegerType()),
        T.StructField("packaging_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("price_mrp", T.DecimalType(10, 2)),
        T.StructField("cost_price", T.DecimalType(10, 2)),
        T.StructField("current_discount_percent", T.DecimalType(5, 2)),
        T.StructField("inventory_quantity", T.IntegerType()),
        T.StructField("initial_inventory_quantity", T.IntegerType()),
        T.StructField("total_cost", T.DecimalType(12, 2)),
        T.StructField("revenue_generated", T.DecimalType(12, 2)),
        T.StructField("store_location_lat", T.DecimalType(10, 8)),
        T.StructField("store_location_lon", T.DecimalType(11, 8)),
        T.StructField("created_at", _TS),
        T.StructField("updated_at", _TS),
    ]),
    "purchases": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price_paid_per_unit", T.DecimalType(10, 2)),
        T.StructField("total_price_paid", T.DecimalType(10, 2)),
        T.StructField("discount_percent", T.DecimalType(5, 2)),
        T.StructField("product_diet_type", T.StringType()),
        T.StructField("user_diet_type", T.StringType()),
        T.StructField("days_to_expiry_at_purchase", T.IntegerType()),
        T.StructField("user_engaged_with_deal", T.IntegerType()),
        T.StructField("created_at", _TS),
    ]),
    "order_requests": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("received_at", _TS),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "feedback": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("received_at", _TS),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("feedback_type", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]),
    "seen_offers": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("last_seen", _TS),
        T.StructField("discount_shown", T.IntegerType()),
    ]),
    "products_history": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("inventory_quantity", T.IntegerType()),
        T.StructField("current_discount_percent", T.DecimalType(5, 2)),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its fixed schema.

    Columns are selected by name and cast to the fixed types, so extra
    columns in the file are ignored and a physically different integer or
    decimal width is normalised once at the scan.
    """
    schema = RAW_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(base_dir, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of one of the store tables.

    Older exports lack some columns (products without cost or stock figures,
    sales without an id); those come back as nulls so the normalisers fill
    their defaults.  List columns may be JSON text and are parsed by the
    normalisers, not here.
    """
    schema = RAW_SCHEMAS[table]
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType):
            cols.append(_text_to_array(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})").alias(f.name))
    return raw.select(cols)


def _text_to_array(col):
    from shelfwise.functions.normalize import parse_list_text

    return parse_list_text(col, lower=False)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table.  CSV output encodes array and map columns as JSON text."""
    out = df
    if fmt == "csv":
        out = df.select([
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
            for f in df.schema.fields
        ])
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        # Quotes inside fields are doubled, as the CSV reader expects.
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table with its fixed schema.

    ``path`` may be a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file, which is then read from its folder with
    a file-name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
