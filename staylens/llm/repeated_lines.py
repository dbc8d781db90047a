"""Lines that many documents share, found with levelled sorted runs of line hashes.

What is known about lines is stored in runs: tables of line hashes, bucketed and
sorted by hash, with the number of documents that hold each line and the
largest of their ids. A new batch of documents is merge-joined with the runs.
Lines whose fate the runs have settled are left out, and the rest becomes a run
of its own. When several runs of one size have gathered, they are merged into
one of the next level, so a batch meets few runs however many came before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import fits_broadcast, sized_join
from staylens.session import shared_dir

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
# Batches that a whole table is dealt into, and runs of one size that are merged.
BATCHES = 4
FAN_IN = 3
BLANKS = b" \t\n\x0b\x0c\r"
# Lines to drop, of all documents together, that are sent to every task at most.
BROADCAST_LINES = 2_000_000
RUN_COLUMNS = "key BINARY, documents BIGINT, top BIGINT"


def line_key(line: bytes) -> bytes | None:
    """A 128-bit hash of a line without outer blanks and with A-Z in lower case; None for a short line."""
    bare = line.strip(BLANKS).lower()
    if len(bare) < MIN_CHARACTERS or (len(bare) < 4 * MIN_CHARACTERS and len(bare.decode("utf-8", "replace")) < MIN_CHARACTERS):
        return None
    return xxhash.xxh3_128_digest(bare)


def line_keys(texts: pd.Series) -> pd.Series:
    """The distinct keys of each text's lines, in order."""
    return pd.Series([[k for k in dict.fromkeys(map(line_key, (t or "").encode().split(b"\n"))) if k] for t in texts])


def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Each text without the lines whose key is in its list, and how many those are. A null list gives nulls."""
    out = []
    for text, keys in zip(texts, dropped, strict=True):
        if keys is None:
            out.append((None, None))
            continue
        gone, lines = set(map(bytes, keys)), text.split("\n")
        kept = [line for line in lines if line_key(line.encode()) not in gone]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_dropped"]).astype({"n_dropped": "Int64"})


@dataclass(frozen=True)
class LineRuns:
    """Stored runs under one folder. Each is named by the first and last batch that it holds.

    A run counts once Spark has committed it, and one that lies within a larger
    run is no longer read. So a job stopped at any point can be started again,
    and a batch that is already stored is not added twice.
    """

    spark: SparkSession
    root: str
    fan_in: int = FAN_IN

    def runs(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and folder name of the runs in use, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/run-*/_SUCCESS")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getParent().getName() for s in fs.globStatus(path) or []]
        found = sorted(((int(n.split("-")[1]), int(n.split("-")[2]), n) for n in names), key=lambda r: (r[0], -r[1]))
        used: list[tuple[int, int, str]] = []
        for run in found:
            if not used or run[1] > used[-1][1]:
                used.append(run)
        return used

    def read(self, name: str) -> DataFrame:
        """One run, known to Spark as bucketed and sorted, so that joins on its key needn't shuffle it."""
        table = f"line_run_{uuid.uuid4().hex}"
        buckets = name.split("-")[3]
        self.spark.sql(
            f"CREATE TABLE {table} ({RUN_COLUMNS}) USING parquet"
            f" CLUSTERED BY (key) SORTED BY (key) INTO {buckets} BUCKETS LOCATION '{self.root}/{name}'"
        )
        run = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # only the name; the files stay
        return run

    def write(self, rows: DataFrame, first: int, last: int) -> None:
        """Store rows of distinct keys as the run of some batches."""
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"line_run_{uuid.uuid4().hex}"
        where = f"{self.root}/run-{first:06d}-{last:06d}-{buckets}-{uuid.uuid4().hex[:8]}"
        rows.write.bucketBy(buckets, "key").sortBy("key").option("path", where).format("parquet").saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")

    def add(self, batch: int, lines: DataFrame) -> None:
        """Take in a batch: ``key`` and ``doc_id`` for each distinct line of each of its documents.

        Batches are numbered from 0 and come in order. A line is settled, and
        left out, if a run has it in enough documents and under a larger id.
        """
        runs = self.runs()
        if runs and runs[-1][1] >= batch:
            return
        fresh = lines.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("top"))
        for _, _, name in runs:
            known = self.read(name).where(F.col("documents") >= MIN_DOCUMENTS)
            settled = (fresh["key"] == known["key"]) & (F.coalesce(fresh["top"] <= known["top"], fresh["top"].isNull()))
            fresh = fresh.join(known, settled, "left_anti")
        self.write(fresh, batch, batch)
        self.compact()

    def compact(self) -> None:
        """Merge the newest runs while ``fan_in`` of them hold equally many batches."""
        while len(newest := self.runs()[-self.fan_in :]) == self.fan_in and len({last - first for first, last, _ in newest}) == 1:
            self.write(self.merged(newest), newest[0][0], newest[-1][1])

    def merged(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        """What the runs know together, one row per line."""
        rows = self.spark.createDataFrame([], RUN_COLUMNS)
        for _, _, name in runs:
            rows = rows.unionByName(self.read(name))
        return rows.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("top").alias("top"))

    def repeated(self) -> DataFrame:
        """``key`` and ``top`` (the largest document id) of every line in at least ``MIN_DOCUMENTS`` documents."""
        return self.merged(self.runs()).where(F.col("documents") >= MIN_DOCUMENTS).select("key", "top")


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES, fan_in: int = FAN_IN) -> DataFrame:
    """``documents`` without the lines that three or more of them share, except in the one with the largest id.

    Lines are compared without outer blanks and with A-Z as a-z, and those of
    fewer than 20 characters always stay. All columns are kept; ``text`` holds
    the remaining lines, and ``n_lines`` and ``n_dropped`` (replaced if they
    exist) count the lines before and those dropped.

    ``documents`` needs ``doc_id`` and ``text``. A null or empty text is one
    empty line. Repeated rows count as documents of their own; under the
    largest id they all keep the line. A null id is smaller than any other. An
    empty table gives an empty result.
    """
    spark = documents.sparkSession
    root = f"{shared_dir(spark)}/lines-{uuid.uuid4().hex}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row: list[Column] = [F.col("doc_id").cast("long").alias("__id"), F.xxhash64(text).alias("__hash")]
    batch = F.pmod(F.xxhash64("__id"), F.lit(batches)).cast("int")
    held = documents.select(*row, F.explode(F.pandas_udf(line_keys, "array<binary>")(text)).alias("key")).withColumn("batch", batch)
    held.write.partitionBy("batch").parquet(f"{root}/held")
    held = spark.read.schema("__id long, __hash long, key binary, batch int").parquet(f"{root}/held")

    runs = LineRuns(spark, f"{root}/runs", fan_in)
    for number in range(batches):
        runs.add(number, held.where(F.col("batch") == number).select("key", F.col("__id").alias("doc_id")))
    repeated = runs.repeated().withColumnRenamed("key", "__key")

    found = sized_join(held, repeated, "key", "__key", "left").where(F.col("__key").isNotNull())
    lost = F.coalesce(F.col("__id") < F.col("top"), F.col("__id").isNull() & F.col("top").isNotNull())
    gone = found.where(lost).groupBy("__id", "__hash").agg(F.collect_set("key").alias("__gone")).checkpoint()
    small = (gone.agg(F.sum(F.size("__gone"))).first()[0] or 0) <= BROADCAST_LINES and fits_broadcast(gone, BROADCAST_LINES)
    gone = gone.select(F.col("__id").alias("__gone_id"), F.col("__hash").alias("__gone_hash"), "__gone")

    hashed = documents.drop("n_lines", "n_dropped").withColumns({"__hash": F.xxhash64(text), "__id": F.col("doc_id").cast("long")})
    same = hashed["__id"].eqNullSafe(gone["__gone_id"]) & (hashed["__hash"] == gone["__gone_hash"])
    marked = hashed.join(F.broadcast(gone) if small else gone, same, "left")
    # Python only gets the texts that lose a line.
    shorter = F.pandas_udf(without_lines, "text string, n_dropped long")(F.when(F.col("__gone").isNotNull(), text), F.col("__gone"))
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return marked.withColumn("__kept", shorter).select(
        *[F.coalesce("__kept.text", text).alias("text") if c == "text" else F.col(c) for c in names],
        n_lines.cast("long").alias("n_lines"),
        F.coalesce("__kept.n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
    )
