"""A sentiment classifier over review comments, built with Spark ML.

The pipeline normalises the text (lower case, ``<br/>`` and HTML entities to
spaces), splits it into letter and digit runs, hashes the words and their
adjacent pairs into a fixed-width term-count vector and fits a multinomial
naive Bayes model. Fitting is one distributed pass that sums term counts per
label, so its cost grows linearly with the reviews and its memory with the
fixed vector width, not with the vocabulary.

Labelled rows are silver reviews with a comment and a sentiment of exactly
positive, negative or neutral. The held-out rows are the labelled rows whose
``review_id`` ends in the hex digit 0 or 1, about one in eight, a split that
depends only on the row and so is the same on every run and partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("positive", "negative", "neutral")
HELD_OUT_DIGITS = ("0", "1")
NUM_FEATURES = 1 << 18


def label_index(c: Column) -> Column:
    """0, 1, 2 for positive, negative, neutral; NULL otherwise."""
    expr = F.lit(None).cast("double")
    for i, label in reversed(list(enumerate(LABELS))):
        expr = F.when(c == label, F.lit(float(i))).otherwise(expr)
    return expr


def index_label(c: Column) -> Column:
    """The label text of a predicted index."""
    expr = F.lit(None).cast("string")
    for i, label in reversed(list(enumerate(LABELS))):
        expr = F.when(c == float(i), F.lit(label)).otherwise(expr)
    return expr


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Silver reviews with a comment and one of the three labels, with ``label``."""
    kept = reviews.where(F.col("comments").isNotNull() & F.col("sentiment").isin(list(LABELS)))
    return kept.withColumn("label", label_index(F.col("sentiment")))


def is_held_out(review_id: Column) -> Column:
    return F.substring(review_id, -1, 1).isin(list(HELD_OUT_DIGITS))


def sentiment_pipeline(num_features: int = NUM_FEATURES) -> Pipeline:
    """Text normalisation, words and word pairs, hashed counts, naive Bayes."""
    clean = SQLTransformer(
        statement=(
            "SELECT *, lower(regexp_replace(regexp_replace(comments, '(?i)<br\\\\s*/?>', ' '), "
            "'&[a-zA-Z#0-9]+;', ' ')) AS _text FROM __THIS__"
        )
    )
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}']+", gaps=True, minTokenLength=1)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[clean, words, pairs, merge, tf, nb])


def fit_sentiment_model(training: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled rows (``comments`` and ``label``)."""
    return sentiment_pipeline().fit(training.select("comments", "label"))


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``predicted``, NULL where the comment is NULL."""
    with_text = reviews.where(F.col("comments").isNotNull())
    scored = model.transform(with_text.withColumn("label", F.lit(0.0)))
    predicted = scored.select(
        *[F.col(c) for c in reviews.columns],
        index_label(F.col("prediction")).alias("predicted"),
    )
    no_text = reviews.where(F.col("comments").isNull()).withColumn("predicted", F.lit(None).cast("string"))
    return predicted.unionByName(no_text)


def held_out_predictions(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train on labelled rows outside the held-out split, store the model, predict the held-out rows."""
    labelled = labelled_reviews(reviews)
    model = fit_sentiment_model(labelled.where(~is_held_out(F.col("review_id"))))
    model.write().save(model_path)
    test = labelled.where(is_held_out(F.col("review_id"))).select("review_id", "sentiment", "comments")
    return predict_sentiment(model, test).select("review_id", "sentiment", "predicted")


def impute_sentiment(reviews: DataFrame, model_path: str) -> DataFrame:
    """Predicted labels for silver reviews whose label is missing or not one of the three.

    The model is trained on every labelled row and stored at ``model_path``.
    """
    model = fit_sentiment_model(labelled_reviews(reviews))
    model.write().save(model_path)
    unlabelled = reviews.where(F.col("sentiment").isNull() | ~F.col("sentiment").isin(list(LABELS)))
    return predict_sentiment(model, unlabelled.select("review_id", "sentiment", "comments")).select(
        "review_id", "sentiment", "predicted"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: held-out rows, share predicted right and share of the most common true label.

    Counts per true label first, then one small aggregation over those
    groups, so no row leaves its task more than once.
    """
    per_label = predictions.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("predicted") == F.col("sentiment")).alias("_right"),
    )
    return per_label.agg(
        F.sum("_n").cast("long").alias("n_rows"),
        (F.sum("_right") / F.sum("_n")).alias("accuracy"),
        (F.max("_n") / F.sum("_n")).alias("majority_share"),
    )
