"""One function per job, applying an operator with production settings to whole tables.

Every job takes ``(spark, root)`` and returns a DataFrame; ``root`` is the
folder that holds the tables as ``{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    main_text,
    mixing,
    packing,
    phrases,
    quality_model,
    quality_rules,
    repeated_lines,
    simhash,
    tokens,
    toxicity,
    transcripts,
    vector_search,
)
from staylens.llm.texts import held_out, read_table

TOKEN_LIMIT = 1024
# Every vector whose id is divisible by this is a query.
QUERY_STEP = 50


def quality_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each decision."""
    documents = read_table(spark, root, "documents")
    labeller = quality_rules.learn_labeller(documents, read_table(spark, root, "labels"))
    return quality_rules.quality_report(documents, labeller)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good text, and the decision at one half."""
    documents = read_table(spark, root, "documents")
    model = quality_model.learn_quality(documents, read_table(spark, root, "labels"))
    return scored(documents, quality_model.quality_score(F.col("text"), model), quality_model.THRESHOLD)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, and the decision at 0.7."""
    documents = read_table(spark, root, "documents")
    model = toxicity.learn_toxicity(documents, read_table(spark, root, "labels"))
    return scored(documents, toxicity.toxicity_score(F.col("text"), model), toxicity.THRESHOLD)


def scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by SimHash of three-word shingles."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources are mixed to their target weights."""
    return mixing.mix_copies(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds one training sequence."""
    counted = tokens.token_counts(read_table(spark, root, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    embeddings = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % QUERY_STEP == 0))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of the text that stays."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw support chat in one canonical form, with its speakers recovered."""
    chats = read_table(spark, root, "chat_transcripts")
    return transcripts.parse_transcripts(chats, transcripts.learn_speakers(chats))


def transcript_roles(spark: SparkSession, root: str) -> DataFrame:
    """Who says what in every raw support chat, one row per turn."""
    turns = chat_texts(spark, root).select("transcript_id", F.posexplode("turns").alias("turn", "said"))
    return turns.select("transcript_id", F.col("turn").cast("long").alias("turn"), "said.role", F.col("said.content").alias("text"))
