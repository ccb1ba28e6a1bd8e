"""Erase accounts from the stored posts, and from the derived counts and search index."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.dates import timestamp_literal
from tagtide.functions.numbers import null_to_zero
from tagtide.functions.text import extract_retweeted_author
from tagtide.operators.mentions import count_mentions
from tagtide.plans.publishing import publish, build_timestamped_counts
from tagtide.plans.workspace import RUN_TIME, Workspace
from tagtide.runtime.scratch import materialize, staged
from tagtide.sinks.rewrite import Replacement, recover_rewrite, rewrite_atomically
from tagtide.sinks.search_index import SearchIndex
from tagtide.sinks.tables import COUNTS, TWEETS, Database, is_in_days, stored_file
from tagtide.sources.datasets import read_account_labels, read_tweets

# Join on the author and retweeted author. Including the file reduces skew from hot accounts.
_MATCH_KEYS = ["accounts", "stored_file"]


def erase_accounts(
    database: Database, accounts: DataFrame, index: SearchIndex, run_time: datetime
) -> None:
    """Delete the posts of each ``user_name`` in ``accounts``, and any retweets of those posts.

    Names are matched exactly. Only day partitions with deleted rows are rewritten. Counts are
    decremented in the same atomic rewrite, so erasure is idempotent and safe to retry.
    """
    tweets = database.table(TWEETS)
    counts = database.table(COUNTS)
    recover_rewrite(tweets, counts)
    post_accounts = F.array(
        "user_name", F.nullif(extract_retweeted_author(), F.lit(""))
    )
    posts = tweets.read().select("*", post_accounts.alias("accounts"), stored_file())
    account_keys = posts.select(
        *_MATCH_KEYS, "tweet_day", F.explode("accounts").alias("user_name")
    ).distinct()
    with staged(account_keys.join(accounts, "user_name", "left_semi")) as delete_keys:
        affected_days = [
            row.tweet_day
            for row in delete_keys.select("tweet_day").distinct().collect()
        ]
        if affected_days:
            partition_rows = posts.filter(is_in_days(F.col("tweet_day"), affected_days))
            deleted_counts = count_mentions(
                partition_rows.join(delete_keys, _MATCH_KEYS, "left_semi")
            ).toDF("hashtag", "lost")
            updated_counts = (
                counts.read()
                .join(deleted_counts, "hashtag", "left")
                .withColumn("count", F.col("count") - null_to_zero("lost"))
                .withColumn("timestamp", timestamp_literal(run_time))
            )
            rewrite_atomically(
                Replacement(
                    tweets,
                    partition_rows.join(delete_keys, _MATCH_KEYS, "left_anti"),
                    affected_days,
                ),
                Replacement(counts, updated_counts.filter("count > 0")),
            )
    publish(counts, index)


def author_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts labelled as automated, and report each hashtag's count before and after."""
    workspace = Workspace(spark)
    tweets = workspace.stored(TWEETS, read_tweets(spark, data_dir))
    initial_counts = materialize(build_timestamped_counts(tweets.read(), RUN_TIME))
    counts = workspace.stored(COUNTS, initial_counts)
    index = SearchIndex(spark, f"{workspace.export_folder}/index")
    publish(counts, index)

    automated_accounts = (
        read_account_labels(spark, data_dir).filter("is_automated").select("user_name")
    )
    erase_accounts(workspace.database, automated_accounts.distinct(), index, RUN_TIME)
    return (
        initial_counts.select("hashtag", F.col("count").alias("old_count"))
        .join(counts.read(), "hashtag", "left")
        .join(index.read().select("hashtag", "doc_id"), "hashtag", "left")
        .select(
            "hashtag",
            "old_count",
            null_to_zero("count").alias("count"),
            F.isnotnull("doc_id").alias("published"),
            F.lit(tweets.read().count()).cast("long").alias("table_rows"),
        )
    )
