"""Explicit schemas. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Post columns, in CSV export order.
POST = StructType(
    [
        StructField("id", StringType()),
        StructField("user_name", StringType()),
        StructField("user_location", StringType()),
        StructField("user_description", StringType()),
        StructField("user_created", TimestampType()),
        StructField("user_followers", LongType()),
        StructField("user_friends", LongType()),
        StructField("user_favourites", LongType()),
        StructField("user_verified", BooleanType()),
        StructField("date", TimestampType()),
        StructField("text", StringType()),
        StructField("hashtags", StringType()),
        StructField("source", StringType()),
        StructField("retweets", LongType()),
        StructField("favorites", LongType()),
        StructField("is_retweet", BooleanType()),
    ]
)
POST_COLUMNS = tuple(POST.fieldNames())

# A single fetch of a post by the collector.
DELIVERY = StructType(
    [
        StructField("delivery_id", LongType(), nullable=False),
        StructField("fetched_at", TimestampType(), nullable=False),
        *POST.fields,
    ]
)

# An expected CSV export; content is null if the file never arrived.
EXPORT_FILE = StructType(
    [
        StructField("file_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("received_at", TimestampType(), nullable=False),
        StructField("content", StringType()),
    ]
)

# A hashtag's mention count, with the timestamp of the run that computed it.
TAG_COUNT = StructType(
    [
        StructField("hashtag", StringType(), nullable=False),
        StructField("count", LongType(), nullable=False),
        StructField("timestamp", TimestampType(), nullable=False),
    ]
)

# A document in the dashboard's search index.
SEARCH_DOCUMENT = StructType(
    [
        StructField("hashtag", StringType()),
        StructField("count", IntegerType()),
    ]
)

# A label indicating whether an account is automated; is_automated is null if undetermined.
ACCOUNT_LABEL = StructType(
    [
        StructField("label_id", LongType(), nullable=False),
        StructField("user_name", StringType()),
        StructField("is_automated", BooleanType()),
        StructField("labelled_at", TimestampType(), nullable=False),
    ]
)

# A watchlist entry mapping a tag to a brand.
TRACKED_TAG = StructType(
    [
        StructField("tag", StringType(), nullable=False),
        StructField("topic", StringType(), nullable=False),
    ]
)
