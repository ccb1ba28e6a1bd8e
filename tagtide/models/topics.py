"""Classification of posts by tracked brand, using only their words as features."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import tag_set
from tagtide.functions.text import extract_words
from tagtide.models.holdout import CUTOFF, split_at
from tagtide.operators.mentions import prevent_filter_pushdown
from tagtide.operators.watchlist import with_topics
from tagtide.runtime.scratch import materialize_with_count
from tagtide.sources.datasets import read_tracked_tags, read_tweets

# Words are hashed into a fixed number of features, so model size is independent of input size.
NUM_FEATURES = 2**15
SMOOTHING = 0.1


def with_known_topic(posts: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    """Return ``id``, ``date``, ``text`` and ``known_topic`` (null unless exactly one matches)."""
    tagged = posts.select(
        "id", "date", "text", prevent_filter_pushdown(tag_set()).alias("tags")
    )
    known_topic = F.when(F.size("topics") == 1, F.get("topics", 0)).alias("known_topic")
    return with_topics(tagged, tracked_tags).select("id", "date", "text", known_topic)


def fit_topic_model(examples: DataFrame) -> PipelineModel:
    """Fit a naive Bayes model of ``known_topic`` on ``words`` that outputs ``predicted_topic``."""
    indexer = StringIndexer(inputCol="known_topic", outputCol="label").fit(examples)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def classify_topics(
    posts: DataFrame, tracked_tags: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on posts before ``cutoff`` and predict a topic for each post at or after it."""
    train, test = split_at(with_known_topic(posts, tracked_tags), cutoff)
    labelled = train.filter(F.isnotnull("known_topic")).withColumn(
        "words", extract_words()
    )
    examples, count = materialize_with_count(labelled.select("known_topic", "words"))
    if not count:
        return test.withColumn("predicted_topic", F.lit(None).cast("string"))
    predictions = fit_topic_model(examples).transform(
        test.withColumn("words", extract_words())
    )
    return predictions.select(*test.columns, "predicted_topic")


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify posts in the holdout period by brand, including those without a tracked hashtag."""
    posts = read_tweets(spark, data_dir)
    tracked_tags = read_tracked_tags(spark, data_dir)
    return classify_topics(posts, tracked_tags, CUTOFF)
