"""From crawled documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)``: the rows that the stage before it
kept, and the folder of the input tables, from which models are learned. Its
result is written as Parquet and read back as the next stage's input, so a
failure repeats one stage. All stages but the last return the columns of
``documents``.

Documents with a null, empty or blank text are rejected by the rules. A null id
is kept; of near copies one with an id stays if there is one. Further columns
are carried along up to the last stage, whose result replaces them. An empty
corpus gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import mixing, packing, quality_model, quality_rules, simhash
from staylens.llm.texts import read_table
from staylens.session import shared_dir


def drop_bad_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the quality classifier takes for bad text."""
    model = quality_model.learn_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return quality_model.keep_good_documents(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that are too short, repeat themselves or are mostly boilerplate lines."""
    labeller = quality_rules.learn_labeller(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return quality_rules.keep_good_documents(docs, labeller)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target shares."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the mix and give each piece its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_bad_text),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
