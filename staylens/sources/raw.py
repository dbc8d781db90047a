"""Bronze readers: raw tables by name, with declared schemas and no inference.

A raw table lives at ``template.format(root=..., name=..., ext=...)``; the
default template is ``{root}/{name}.{ext}``, which fits both one file and a
directory of part files. Parquet is the default format. CSV is read the way
exported rental data needs it: a header row, quoted fields that may hold
quotes and line breaks, and FAILFAST so a malformed file stops the job.
Columns are selected by name, so their order in the source and any extra
columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_SCHEMAS: dict[str, StructType] = {
    "listings": StructType(
        [
            StructField("id", LongType()),
            StructField("listing_url", StringType()),
            StructField("name", StringType()),
            StructField("room_type", StringType()),
            StructField("minimum_nights", IntegerType()),
            StructField("host_id", LongType()),
            StructField("price", StringType()),
            StructField("created_at", StringType()),
            StructField("updated_at", StringType()),
        ]
    ),
    "hosts": StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("is_superhost", StringType()),
            StructField("created_at", StringType()),
            StructField("updated_at", StringType()),
        ]
    ),
    "reviews": StructType(
        [
            StructField("listing_id", LongType()),
            StructField("date", StringType()),
            StructField("reviewer_name", StringType()),
            StructField("comments", StringType()),
            StructField("sentiment", StringType()),
            StructField("scraped_at", TimestampType()),
        ]
    ),
    "full_moon_dates": StructType([StructField("full_moon_date", StringType())]),
    "listing_snapshots": StructType(
        [
            StructField("id", LongType()),
            StructField("price", StringType()),
            StructField("updated_at", StringType()),
        ]
    ),
    "guest_reviews": StructType(
        [
            StructField("reviewer_id", LongType()),
            StructField("listing_id", LongType()),
            StructField("date", StringType()),
            StructField("reviewer_name", StringType()),
            StructField("sentiment", StringType()),
        ]
    ),
}

DEFAULT_TEMPLATE = "{root}/{name}.{ext}"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def source_path(root: str, name: str, fmt: str = "parquet", template: str = DEFAULT_TEMPLATE) -> str:
    """Location of a raw table."""
    return template.format(root=root.rstrip("/"), name=name, ext=fmt)


def read_source(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    template: str = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Scan one raw table with its declared schema; columns in declared order.

    Columns are found by name: their order in the files is free and further
    columns are left out. A declared column that is missing stops the job.
    """
    schema = RAW_SCHEMAS[name]
    path = source_path(root, name, fmt, template)
    options = CSV_OPTIONS if fmt == "csv" else {}
    delivered = spark.read.options(**options).format(fmt).load(path).columns
    missing = [f.name for f in schema.fields if f.name not in delivered]
    if missing:
        raise ValueError(f"raw table '{name}' at {path} lacks the columns {', '.join(missing)}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # CSV fields have places, not names, so the schema follows the header.
        declared = {f.name: f for f in schema.fields}
        in_order = StructType([declared.get(c, StructField(c, StringType())) for c in delivered])
        df = spark.read.schema(in_order).options(**options, enforceSchema="false").csv(path)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        df = reader.format(fmt).load(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def raw_listings(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every raw listing row and column, unchanged."""
    return read_source(spark, root, "listings", fmt)


def raw_hosts(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every raw host row and column, unchanged."""
    return read_source(spark, root, "hosts", fmt)


def raw_reviews(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every raw review row, comments whole (quotes, line breaks, padding)."""
    return read_source(spark, root, "reviews", fmt)


def raw_calendar(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every raw full-moon row, NULL rows and repeated dates included."""
    return read_source(spark, root, "full_moon_dates", fmt)
