"""The warehouse: silver and gold tables built from raw inputs and stored.

A :class:`Warehouse` binds one raw input location to one table store. Each
stored table is a *model*: a name, the tables it reads and a pure
``DataFrame`` function that builds it. ``build`` always rebuilds a table in
full and replaces the stored one atomically; ``table`` opens the stored table
while it is current and rebuilds it otherwise, so reports over the fact table
reuse one stored copy instead of re-running the whole pipeline.

Each stored table carries a signature of what it was built from: the raw files
(path, size and time), the models in between and their versions. When new raw
data arrives the signature no longer matches and the table is rebuilt, the
tables it reads first. Raise a model's ``version`` when its logic changes.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.cleaning import (
    clean_calendar,
    clean_hosts,
    clean_listings,
    clean_reviews,
    latest_listings,
    listing_catalog,
    reject_raw_reviews,
)
from staylens.operators.enrichment import enrich_reviews, flag_calendar_days
from staylens.operators.metrics import full_moon_impact, host_metrics, host_portfolio, listing_sentiment, review_trends
from staylens.operators.reports import filter_options
from staylens.operators.summaries import monthly_sketches
from staylens.session import WAREHOUSE_CONF, shared_dir
from staylens.sources.raw import read_source, source_path
from staylens.sources.store import TableStore

RAW_PREFIX = "raw."


@dataclass(frozen=True)
class Model:
    """A stored table: its inputs (model names or ``raw.<table>``) and builder.

    ``sort_within`` orders the rows inside each written file, so that Parquet
    row-group statistics on those columns are narrow and range filters on
    them skip most row groups. It sorts each task's rows locally; there is no
    extra shuffle.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    partition_by: tuple[str, ...] = ()
    sort_within: tuple[str, ...] = ()
    version: int = 1

    def output(self, *inputs: DataFrame) -> DataFrame:
        df = self.build(*inputs)
        return df.sortWithinPartitions(*self.sort_within) if self.sort_within else df


# Every stored table, in an order where each model follows its inputs.
MODELS: tuple[Model, ...] = (
    Model("stg_full_moon_dates", ("raw.full_moon_dates",), clean_calendar),
    Model("stg_listings", ("raw.listings",), clean_listings),
    Model("stg_hosts", ("raw.hosts",), clean_hosts),
    Model("stg_reviews", ("raw.reviews",), clean_reviews),
    Model("stg_reviews_full_moon", ("stg_reviews", "stg_full_moon_dates"), flag_calendar_days),
    Model("gold_listings_analytics", ("stg_listings",), listing_catalog),
    Model("gold_hosts_analytics", ("stg_listings",), host_portfolio),
    Model("gold_reviews_analytics", ("stg_reviews",), listing_sentiment),
    Model("gold_full_moon_impact", ("stg_reviews_full_moon",), full_moon_impact),
    Model(
        "gold_reviews_enriched",
        ("stg_reviews_full_moon", "stg_listings", "stg_hosts"),
        enrich_reviews,
        sort_within=("review_date",),
    ),
    Model("gold_filter_options", ("gold_reviews_enriched",), filter_options),
    Model("gold_host_metrics", ("gold_hosts_analytics", "gold_reviews_enriched"), host_metrics),
    Model("gold_review_trends", ("gold_reviews_enriched",), review_trends),
    Model("gold_monthly_sketches", ("gold_reviews_enriched",), monthly_sketches),
    Model("stg_listings_current", ("stg_listings",), latest_listings),
    Model("quarantine_reviews", ("raw.reviews",), reject_raw_reviews),
)
MODEL_BY_NAME = {m.name: m for m in MODELS}

# The tables a full rebuild produces: the calendar, four more silver tables
# and five gold tables.
WAREHOUSE_TABLES = (
    "stg_full_moon_dates",
    "stg_listings",
    "stg_hosts",
    "stg_reviews",
    "stg_reviews_full_moon",
    "gold_listings_analytics",
    "gold_hosts_analytics",
    "gold_reviews_analytics",
    "gold_full_moon_impact",
    "gold_reviews_enriched",
)


def default_location(spark: SparkSession, source_root: str) -> str:
    """Store location for one input location, inside the cluster's shared folder.

    ``spark.staylens.warehouse.dir`` overrides the base folder; otherwise it
    is a folder inside ``spark.checkpoint.dir``.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/staylens-warehouse"
    tag = hashlib.sha1(f"{source_root.rstrip('/')}".encode("utf-8")).hexdigest()[:16]
    return f"{base.rstrip('/')}/{tag}"


@dataclass
class Warehouse:
    """Stored tables for the raw inputs under ``source_root``."""

    spark: SparkSession
    source_root: str
    location: str | None = None
    fmt: str = "parquet"
    store: TableStore = field(init=False)

    def __post_init__(self) -> None:
        where = self.location or default_location(self.spark, self.source_root)
        self.store = TableStore(self.spark, where)

    def area(self, *parts: str) -> str:
        """A folder inside the store for models, stream checkpoints and outputs."""
        return "/".join([self.store.root.rstrip("/"), "_areas", *parts])

    def fresh_area(self, *parts: str) -> str:
        """A new, never used folder inside :meth:`area`, for one run's output."""
        return self.area(*parts, f"run-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")

    def raw(self, name: str) -> DataFrame:
        """A raw input table read with its declared schema."""
        return read_source(self.spark, self.source_root, name, self.fmt)

    def _input(self, ref: str) -> DataFrame:
        if ref.startswith(RAW_PREFIX):
            return self.raw(ref[len(RAW_PREFIX):])
        return self.table(ref)

    def signature(self, ref: str) -> str:
        """A digest of the raw files and model versions behind a table."""
        if ref.startswith(RAW_PREFIX):
            parts = self.store.files(source_path(self.source_root, ref[len(RAW_PREFIX):], self.fmt))
        else:
            model = MODEL_BY_NAME[ref]
            parts = [model.name, str(model.version), *map(self.signature, model.inputs)]
        return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]

    def build(self, name: str) -> DataFrame:
        """Rebuild one model from its inputs, themselves rebuilt if outdated, and replace the stored table."""
        model = MODEL_BY_NAME[name]
        signature = self.signature(name)
        df = model.output(*[self._input(ref) for ref in model.inputs])
        return self.store.publish(df, name, model.partition_by, signature)

    def table(self, name: str) -> DataFrame:
        """The stored table, built first if it is missing or its inputs have changed."""
        if self.store.signature(name) == self.signature(name):
            return self.store.read(name)
        return self.build(name)

    def fact(self) -> DataFrame:
        """The stored review fact table."""
        return self.table("gold_reviews_enriched")

    def options(self) -> DataFrame:
        """What a filter on the fact table offers, stored once per state of the table."""
        return self.table("gold_filter_options")

    def rebuild(self, names: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
        """Rebuild ``names`` in dependency order; one row per table with its row count.

        Every table is replaced in full, reading the tables rebuilt before it
        in the same run. A run stopped midway leaves the earlier versions
        readable, and running again produces the same tables.
        """
        order = [m.name for m in MODELS if m.name in set(names)]
        built: dict[str, DataFrame] = {}
        for name in order:
            model = MODEL_BY_NAME[name]
            signature = self.signature(name)
            inputs = [built[r] if r in built else self._input(r) for r in model.inputs]
            built[name] = self.store.publish(model.output(*inputs), name, model.partition_by, signature)
        counts = [
            built[n].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), F.col("row_count")
            )
            for n in order
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out
