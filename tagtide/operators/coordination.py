"""Detection of actor pairs that perform two or more of the same actions at nearly the same time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.dates import period_number, is_within_seconds
from tagtide.operators.balance import attach
from tagtide.runtime.scratch import materialize, release


def find_coordinated_pairs(events: DataFrame, seconds: int) -> DataFrame:
    """Find actor pairs that match on at least two distinct actions. The result is exact.

    ``events`` has ``actor``, ``action`` and ``time``. Two events match if different actors perform
    the same action at most ``seconds`` apart. Returns ``actor_a`` < ``actor_b``, their number of
    matched ``actions``, and ``first_at`` and ``last_at`` over their matching events.

    Events are bucketed by action and time. Since a pair needs two actions, each actor can use the
    cheaper of two candidate searches. Actors with few events are joined on pairs of buckets. Actors
    with many are joined on single buckets, skipping the action with the most potential partners.
    Candidates from both searches are then verified against the exact timestamps.
    """
    events = _filter_cooccurring_events(
        events.distinct().withColumn("slot", period_number("time", seconds))
    )
    planned_events = materialize(attach(events, _plan_actor_searches(events), "actor"))
    release(events)
    partner_spans = _build_partner_time_spans(planned_events)

    single_bucket_pairs = (
        planned_events.filter("NOT by_twos AND action != busiest")
        .join(partner_spans, ["action", "slot"])
        .filter(_is_match(seconds))
        .select(
            "actor", "partner", F.explode(F.array("action", "busiest")).alias("action")
        )
    )
    symmetric_pairs = F.stack(F.lit(2), "actor", "partner", "partner", "actor").alias(
        "actor", "partner"
    )
    candidates = single_bucket_pairs.union(
        _find_pairs_sharing_two_buckets(planned_events.filter("by_twos"))
    )
    return (
        candidates.select(symmetric_pairs, "action")
        .distinct()
        .join(
            planned_events.selectExpr("actor AS partner", "action").distinct(),
            ["partner", "action"],
        )
        .join(planned_events, ["actor", "action"])
        .join(partner_spans, ["partner", "action", "slot"])
        .filter(_is_match(seconds))
        .groupBy(
            F.least("actor", "partner").alias("actor_a"),
            F.greatest("actor", "partner").alias("actor_b"),
        )
        .agg(
            F.count_distinct("action").alias("actions"),
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
        )
        .filter("actions > 1")
    )


def _plan_actor_searches(events: DataFrame) -> DataFrame:
    """Choose the cheaper candidate search for each actor with multiple actions.

    ``busiest`` is the action with the most potential partners; ``by_twos`` selects the pair join.
    """
    partner_count = F.col("met")
    event_count = F.col("times")
    pair_join_cost = 2 * (F.sum(event_count) ** 2 - F.sum(event_count**2))
    return (
        events.groupBy("actor", "action")
        .agg(F.sum("crowd").alias("met"), F.count("*").alias("times"))
        .groupBy("actor")
        .agg(
            F.max(F.struct(partner_count, "action"))["action"].alias("busiest"),
            (pair_join_cost < F.sum(partner_count) - F.max(partner_count)).alias(
                "by_twos"
            ),
            F.count("*").alias("actions"),
        )
        .filter("actions > 1")
        .drop("actions")
    )


def _find_pairs_sharing_two_buckets(events: DataFrame) -> DataFrame:
    """Return ``actor``, ``partner`` and both ``action`` values for actors that share two buckets.

    Each bucket spans two slots and each event is in two buckets, so matching events share a bucket.
    """
    slot = F.col("slot")
    actor_buckets = (
        events.select(
            "actor", "action", F.explode(F.array(slot, slot + 1)).alias("slot")
        )
        .distinct()
        .select("actor", F.struct("action", "slot"))
    )
    bucket_pairs = (
        actor_buckets.toDF("actor", "one")
        .join(actor_buckets.toDF("actor", "other"), "actor")
        .filter("one.action < other.action")
    )
    return (
        bucket_pairs.join(
            bucket_pairs.withColumnRenamed("actor", "partner"), ["one", "other"]
        )
        .filter("actor < partner")
        .select("actor", "partner", F.explode(F.array("one.action", "other.action")))
    )


def _build_partner_time_spans(events: DataFrame) -> DataFrame:
    """Return each ``partner``'s time span per action and slot, replicated to the adjacent slots."""
    slot = F.col("slot")
    return (
        events.groupBy(F.col("actor").alias("partner"), "action", "slot")
        .agg(F.min("time").alias("since"), F.max("time").alias("until"))
        .withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    )


def _filter_cooccurring_events(events: DataFrame) -> DataFrame:
    """Keep events whose action another actor performs in the same or an adjacent slot.

    Adds ``crowd``, the number of distinct actors who perform the action in those slots.
    """
    events = materialize(events)
    actor_counts = (
        _build_partner_time_spans(events)
        .groupBy("action", "slot")
        .agg(F.count_distinct("partner").alias("crowd"))
        .filter("crowd > 1")
    )
    cooccurring_events = materialize(attach(events, actor_counts, ["action", "slot"]))
    release(events)
    return cooccurring_events


def _is_match(seconds: int) -> Column:
    """Check whether an event is within ``seconds`` of a different actor's time span."""
    in_window = is_within_seconds("time", "since", seconds) & is_within_seconds(
        "until", "time", seconds
    )
    return (F.col("actor") != F.col("partner")) & in_window
