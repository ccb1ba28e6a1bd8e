"""Match posts to the brands on the watchlist."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import fold_case_unicode
from tagtide.runtime.scratch import materialize

# Watchlists up to this size are inlined as a map literal; larger ones are joined as a table.
MAX_INLINE_ENTRIES = 500


def normalize_watchlist(tracked_tags: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``topic`` (unchanged) and lower-cased ``hashtag``."""
    return tracked_tags.select(
        "topic", fold_case_unicode("tag").alias("hashtag")
    ).distinct()


def collect_topic_map(tracked_tags: DataFrame) -> dict[str, list[str]] | None:
    """Collect a tag-to-topics mapping, or return None if the watchlist is too large to inline."""
    entries = normalize_watchlist(tracked_tags).take(MAX_INLINE_ENTRIES + 1)
    if len(entries) > MAX_INLINE_ENTRIES:
        return None
    topics_by_tag = defaultdict(list)
    for topic, hashtag in entries:
        topics_by_tag[hashtag].append(topic)
    return dict(topics_by_tag)


def with_topics(rows: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    """Add ``topics``, an array of the distinct topics that each row's ``tags`` map to."""
    empty_topics = F.array().cast("array<string>")
    topics_by_tag = collect_topic_map(tracked_tags)
    if topics_by_tag is None:
        joined = _join_topics(rows, tracked_tags)
        return joined.withColumn("topics", F.coalesce("topics", empty_topics))
    if not topics_by_tag:
        return rows.withColumn("topics", empty_topics)
    lookup = F.create_map(
        *(F.lit(part) for entry in topics_by_tag.items() for part in entry)
    )
    topic_arrays = F.transform(
        "tags", lambda tag: F.coalesce(F.try_element_at(lookup, tag), empty_topics)
    )
    return rows.withColumn("topics", F.array_distinct(F.flatten(topic_arrays)))


def _join_topics(rows: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    rows_with_id = materialize(
        rows.withColumn("row_no", F.monotonically_increasing_id())
    )
    topics = (
        rows_with_id.select("row_no", F.explode("tags").alias("hashtag"))
        .join(normalize_watchlist(tracked_tags), "hashtag")
        .groupBy("row_no")
        .agg(F.collect_set("topic").alias("topics"))
    )
    return rows_with_id.join(topics, "row_no", "left").drop("row_no")
