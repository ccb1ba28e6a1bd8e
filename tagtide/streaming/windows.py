"""Windowed streaming aggregations of hashtags: sliding counts, spikes and sessions (waves).

A late row can update a window at any time. To avoid keeping every window in streaming state, each
batch writes its own partial result, and the output tables merge them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.dates import DAY, HOUR, MINUTE, period_number, is_within_seconds
from tagtide.functions.numbers import floor_div
from tagtide.operators.mentions import explode_mentions, explode_tags
from tagtide.plans.workspace import Workspace
from tagtide.runtime.scratch import staged
from tagtide.schemas import DELIVERY
from tagtide.sources.datasets import stream_feed
from tagtide.streaming.once import DeduplicatedFeedJob

_SESSION_COLUMNS = ("first", "last", "deliveries")


class SlidingCounts(DeduplicatedFeedJob):
    """Counts mentions per tag in one-hour windows of posting time that slide every 15 minutes.

    Rows with a null date, or fetched more than an hour after posting, go to :attr:`set_aside`.
    """

    length = HOUR
    slide = 15 * MINUTE
    max_age = HOUR

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self.table(
            "counts",
            key="window_start timestamp, window_end timestamp, hashtag string",
            values="count bigint",
            part=period_number("window_start", DAY),
            count=F.sum,
        )
        fetch_day = period_number("fetched_at", DAY)
        self.set_aside = self.table("set_aside", key=DELIVERY.toDDL(), part=fetch_day)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "timely", is_within_seconds("date", "fetched_at", self.max_age)
        )

    def store_new(self, deliveries: DataFrame, batch_id: int) -> None:
        self.set_aside.write(deliveries.filter("timely IS NOT TRUE"), batch_id)
        counts = (
            explode_mentions(deliveries.filter("timely"), "date")
            .groupBy(
                F.window("date", f"{self.length} seconds", f"{self.slide} seconds"),
                "hashtag",
            )
            .count()
            .select("window.*", "hashtag", "count")
            .toDF("window_start", "window_end", "hashtag", "count")
        )
        self.counts.write(counts, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class SpikeAlerts(DeduplicatedFeedJob):
    """Flags fetch hours in which a tag's count is at least ``factor`` times the previous hour's.

    Each batch re-evaluates only its own tags, for each hour it updates and the following hour.
    Alerts that no longer apply are retracted. No notifications are sent.
    """

    min_count = 6
    factor = 3

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key = "hour bigint, hashtag string"
        day = floor_div(F.col("hour"), 24)
        self.hourly = self.table(
            "hourly", key, values="count bigint", part=day, count=F.sum
        )
        self.alerts = self.table(
            "alerts",
            key,
            values="count bigint, previous_count bigint, stands boolean",
            part=day,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("delivery_id", "fetched_at", "text", "hashtags")

    def store_new(self, deliveries: DataFrame, batch_id: int) -> None:
        mentions = explode_mentions(
            deliveries, period_number("fetched_at", HOUR).alias("hour")
        )
        deltas = self.hourly.write(
            mentions.groupBy("hour", "hashtag").count(), batch_id
        )
        updated_hours = [hour for (hour,) in deltas.select("hour").distinct().collect()]
        affected_hours = sorted(
            {hour + offset for hour in updated_hours for offset in (0, 1)}
        )
        days = {(hour - offset) // 24 for hour in affected_hours for offset in (0, 1)}
        updated_tags = deltas.select("hashtag").distinct()

        hour = F.col("hour")
        count = F.col("count")
        previous = F.col("previous_count")
        prev_hour_window = (
            Window.partitionBy("hashtag").orderBy(hour).rangeBetween(-1, -1)
        )
        evaluated = (
            self.hourly.read(matching=updated_tags, parts=days)
            .withColumn(
                "previous_count",
                F.coalesce(F.sum(count).over(prev_hour_window), F.lit(0)),
            )
            .filter(hour.isin(affected_hours))
            .withColumn(
                "stands", (count >= self.min_count) & (count >= previous * self.factor)
            )
        )
        existing_alerts = self.alerts.read(
            before=batch_id, matching=updated_tags, parts=days
        )
        prev_status = existing_alerts.select(
            "hour", "hashtag", F.col("stands").alias("stood")
        )
        changes = evaluated.join(prev_status, ["hour", "hashtag"], "left").filter(
            "stands OR stood"
        )
        self.alerts.write(changes, batch_id)

    def result(self) -> DataFrame:
        hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
        active_alerts = self.alerts.read().filter("stands")
        return active_alerts.select(hour_start, "hashtag", "count", "previous_count")


class TagSessions(DeduplicatedFeedJob):
    """Groups each tag's posts into sessions separated by more than 30 minutes of inactivity.

    Rows are pre-aggregated per tag and 30-minute bucket, within which no gap can end a session.
    Each batch merges its buckets with the stored sessions for the same tags and days, so a late
    row can bridge two sessions, and even the hottest tag needs at most 48 entries a day. Only
    sessions near midnight are merged on read. Rows fetched over a day after posting are ignored.
    """

    silence = 30 * MINUTE
    max_age = DAY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.daily_waves = self.table(
            "daily_waves",
            key="hashtag string, day bigint",
            values="waves array<struct<first: timestamp, last: timestamp, deliveries: bigint>>",
            part=F.col("day"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        on_time = stream.filter(is_within_seconds("date", "fetched_at", self.max_age))
        return on_time.select("delivery_id", "fetched_at", "date", "text", "hashtags")

    def store_new(self, deliveries: DataFrame, batch_id: int) -> None:
        time_buckets = (
            explode_tags(deliveries, "date", period_number("date", DAY).alias("day"))
            .groupBy(
                "hashtag", "day", period_number("date", self.silence).alias("slot")
            )
            .agg(F.min("date"), F.max("date"), F.count("*"))
            .drop("slot")
            .toDF("hashtag", "day", *_SESSION_COLUMNS)
        )
        with staged(time_buckets) as incoming:
            keys = incoming.select("hashtag", "day")
            days = self.daily_waves.parts_of(incoming)
            existing = self.daily_waves.read(before=batch_id, matching=keys, parts=days)
            intervals = incoming.union(
                existing.select("hashtag", "day", F.inline("waves"))
            )
            by_day = self._joined(intervals, "hashtag", "day").groupBy("hashtag", "day")
            sessions = F.collect_list(F.struct(*_SESSION_COLUMNS)).alias("waves")
            self.daily_waves.write(by_day.agg(sessions), batch_id)

    def result(self) -> DataFrame:
        sessions = self.daily_waves.read().select("hashtag", F.inline("waves"))
        start_time, end_time = (
            F.pmod(F.unix_seconds(name), DAY) for name in ("first", "last")
        )
        near_midnight = (start_time <= self.silence) | (end_time >= DAY - self.silence)
        midnight_sessions = self._joined(sessions.filter(near_midnight), "hashtag")
        all_sessions = sessions.filter(~near_midnight).union(midnight_sessions)
        return all_sessions.toDF("hashtag", "wave_start", "wave_end", "deliveries")

    def _joined(self, intervals: DataFrame, *keys: str) -> DataFrame:
        """Merge intervals that overlap or are within the inactivity gap into sessions, per key."""
        window = Window.partitionBy(*keys).orderBy("first")
        prev_max_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = is_within_seconds(
            prev_max_end, "first", self.silence
        ).eqNullSafe(True)
        return (
            intervals.withColumn("opening", F.when(~is_same_session, F.col("first")))
            .withColumn("wave_start", F.max("opening").over(window))
            .groupBy(*keys, "wave_start")
            .agg(F.max("last"), F.sum("deliveries"))
            .toDF(*keys, *_SESSION_COLUMNS)
        )


def stream_sliding_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in one-hour windows sliding by 15 minutes, storing late posts separately."""
    job = SlidingCounts(spark, Workspace(spark).folder)
    return job.catch_up(stream_feed(spark, data_dir)).result()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the hours in which a hashtag's volume at least tripled."""
    job = SpikeAlerts(spark, Workspace(spark).folder)
    return job.catch_up(stream_feed(spark, data_dir)).result()


def stream_tag_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each hashtag's activity into sessions, including sessions that are still open."""
    job = TagSessions(spark, Workspace(spark).folder)
    return job.catch_up(stream_feed(spark, data_dir)).result()
