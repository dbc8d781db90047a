"""Incremental review jobs with Structured Streaming.

Raw reviews arrive as files in a landing folder (any streaming source with
the raw review columns works). Each job cleans arriving rows with the same
row-wise expressions as the batch job, drops rows it has already seen and
updates its output, so that once the stream has been consumed the output
equals the batch table built from all rows, whatever the batch boundaries.

Deduplication across batches. Batch cleaning keeps one copy of rows equal in
all seven cleaned columns. A copy may arrive years after the original (a
re-collected review), so no watermark can bound how long a row must be
remembered. The stream keeps one state entry per distinct cleaned row, keyed
by a SHA-256 digest of the seven columns rather than by the row itself: the
state holds a few dozen bytes per review instead of its comment, is hash
partitioned over the state-store tasks and, with the RocksDB provider, lives
off the JVM heap. The number of state partitions is fixed by
``spark.sql.shuffle.partitions`` when a checkpoint is first created, so size
it for the final data before the first start.

Late rows. Nothing is dropped for lateness: monthly counts are keyed by the
month of ``review_date`` and simply update an old month when a late row
arrives.

Progress and restarts. Every query has a checkpoint location in the shared
folder. The fact stream writes through Spark's Parquet file sink, whose
commit log makes each micro-batch land exactly once. Aggregate streams run in
update mode and append the rows a micro-batch changed, tagged with its batch
id, to a stored changelog; a batch replayed after a failure finds its
segment already committed and writes nothing. The current table is the
newest changelog row per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.expressions import (
    FULL_MOON_LABELS,
    flag_label,
    month_start,
    percent,
    row_digest,
)
from staylens.operators.cleaning import REVIEW_COLUMNS, clean_review_rows
from staylens.operators.enrichment import FACT_COLUMNS, enrich_reviews, flag_calendar_days
from staylens.operators.metrics import sentiment_counts
from staylens.sources.raw import RAW_SCHEMAS
from staylens.sources.store import TableStore

# Most bytes of landed files that one micro-batch takes in, so that a failure
# repeats one batch and not a whole backlog. A larger file is a batch of its own.
BATCH_BYTES = 256 * 1024**3
ROW_DIGEST = "_row_digest"
BATCH_ID = "_batch_id"


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reviews arriving as Parquet files under ``path``, oldest file first.

    ``path`` is a landing folder, or a single file, which is then watched in
    its folder by name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["reviews"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def unseen_reviews(raw_stream: DataFrame) -> DataFrame:
    """Cleaned review rows, each distinct row once over the whole stream."""
    rows = clean_review_rows(raw_stream).withColumn(ROW_DIGEST, row_digest(*REVIEW_COLUMNS))
    return rows.dropDuplicates([ROW_DIGEST]).drop(ROW_DIGEST)


def review_fact_stream(
    raw_stream: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    calendar: DataFrame,
    landed: DataFrame | None = None,
) -> DataFrame:
    """The fact table's rows as the reviews arrive.

    Listings, hosts and the calendar are fixed tables joined to each
    micro-batch (stream-static left joins), so the output rows are those of
    the batch fact table. ``landed`` holds the raw reviews that have arrived
    so far; hot listings are counted in it when the listings are too large to
    broadcast.
    """
    flagged = flag_calendar_days(unseen_reviews(raw_stream), calendar)
    return enrich_reviews(flagged, listings, hosts, counted=landed).select(*FACT_COLUMNS)


def listing_sentiment_stream(raw_stream: DataFrame) -> DataFrame:
    """Running sentiment counts per listing_id of the deduplicated cleaned reviews."""
    return unseen_reviews(raw_stream).groupBy("listing_id").agg(*sentiment_counts())


def listing_days_stream(raw_stream: DataFrame) -> DataFrame:
    """Running counts per listing and review day, from which bursts follow; a late review changes an old day."""
    positive = F.count_if(F.col("sentiment") == "positive").alias("positive_reviews")
    return unseen_reviews(raw_stream).groupBy("listing_id", "review_day").agg(F.count(F.lit(1)).alias("total_reviews"), positive)


def first_collected_stream(raw_stream: DataFrame) -> DataFrame:
    """Each distinct review (by digest) with its listing and the UTC day on which a row of it was first collected."""
    rows = clean_review_rows(raw_stream, "scraped_at").withColumn("review", row_digest(*REVIEW_COLUMNS))
    positive = F.coalesce(F.col("sentiment") == "positive", F.lit(False)).alias("is_positive")
    # The epoch's seconds give the UTC day in any session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86_400).cast("int"))
    return rows.groupBy("review", "listing_id", positive).agg(F.min(day).alias("collected"))


def full_moon_counts_stream(raw_stream: DataFrame, calendar: DataFrame) -> DataFrame:
    """Running sentiment counts per full-moon flag; calendar repeats multiply rows."""
    flagged = flag_calendar_days(unseen_reviews(raw_stream), calendar)
    return flagged.groupBy("is_full_moon").agg(*sentiment_counts())


def monthly_counts_stream(
    raw_stream: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    calendar: DataFrame,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Running fact-row counts per month of review_date; late rows update old months."""
    fact = review_fact_stream(raw_stream, listings, hosts, calendar, landed)
    return fact.groupBy(month_start("review_date").alias("month")).agg(F.count(F.lit(1)).alias("n_reviews"))


# -- sinks --------------------------------------------------------------------


@dataclass(frozen=True)
class StreamLocation:
    """Where one streaming job keeps its output and its checkpoint."""

    root: str
    name: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/output"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(stream: DataFrame, where: StreamLocation, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append a row stream to a Parquet table; exactly once across restarts."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", where.output)
        .option("checkpointLocation", where.checkpoint)
        .queryName(where.name)
    )
    return _trigger(writer, available_now, interval).start()


def start_changelog(
    spark: SparkSession,
    aggregated: DataFrame,
    where: StreamLocation,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's changed aggregate rows to a stored changelog.

    The segment of a batch is keyed by its batch id, so replaying a batch
    after a failure writes nothing twice.
    """
    store = TableStore(spark, f"{where.root.rstrip('/')}/{where.name}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")), "output", key=f"batch{batch_id:012d}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", where.checkpoint)
        .queryName(where.name)
        .foreachBatch(write_batch)
    )
    return _trigger(writer, available_now, interval).start()


def read_appended(spark: SparkSession, where: StreamLocation) -> DataFrame:
    """The committed rows of an appended stream output."""
    return spark.read.parquet(where.output)


def read_changelog(spark: SparkSession, where: StreamLocation, keys: tuple[str, ...]) -> DataFrame:
    """The current aggregate table: per key, the row of the newest batch that changed it."""
    log = TableStore(spark, f"{where.root.rstrip('/')}/{where.name}").read("output")
    values = [c for c in log.columns if c not in (*keys, BATCH_ID)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


# -- current tables in the batch layout ---------------------------------------------


def listing_sentiment_table(counts: DataFrame) -> DataFrame:
    """Per-listing counts with the positive share, as the batch gold table."""
    return counts.select(
        "listing_id",
        "total_reviews",
        "positive_reviews",
        "negative_reviews",
        "neutral_reviews",
        percent("positive_reviews", "total_reviews", 2).alias("positive_rate_pct"),
    )


def full_moon_impact_table(counts: DataFrame) -> DataFrame:
    """Per-flag counts with labels and rates, as the batch gold table."""
    return counts.select(
        "is_full_moon",
        flag_label("is_full_moon", *FULL_MOON_LABELS).alias("moon_period"),
        "total_reviews",
        "positive_reviews",
        "negative_reviews",
        "neutral_reviews",
        percent("positive_reviews", "total_reviews", 2).alias("positive_rate_pct"),
        percent("negative_reviews", "total_reviews", 2).alias("negative_rate_pct"),
    )
