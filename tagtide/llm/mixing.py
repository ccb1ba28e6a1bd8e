"""Mix sources to target weights using a hypergeometric splitting tree, in pure Spark SQL.

Each source is treated as a stream: its documents in seeded random order, repeated per epoch and
split into blocks of a fixed word count. The source's target determines its block quota. The tree
distributes each quota across the shards; each shard takes its own range of the source's permuted
blocks and shuffles the documents in them. Planning uses only per-document metadata, so the text
itself is not shuffled until the output is written.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.columns import once_per_key
from tagtide.llm.splitting_tree import permute_index, split_quotas
from tagtide.operators.balance import broadcast_if_small
from tagtide.operators.ranking import with_row_numbers, with_running_totals
from tagtide.runtime.scratch import materialize, materialize_with_metrics, release

# Bounded because each node of the splitting tree holds one quota per source.
MAX_SOURCES = 1_000_000

# Estimated broadcast size per source, excluding its name.
_SOURCE_BYTES = 96


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: which rows of ``docs`` are sampled and which shards they go to.

    ``rows`` has one row per input row, with ``row_id``, ``doc_id``, ``size``, ``source_size`` and
    ``target``. ``draws`` has one row for each time an input row is sampled, with ``epoch``,
    ``shard`` and the ``shuffle_key`` used to sort within the shard.
    """

    docs: DataFrame
    rows: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each input row with its source statistics and sampled word count (``taken``)."""
        draw_counts = self.draws.groupBy("row_id").agg(F.count("*").alias("uses"))
        sampled_words = (F.col("size") * F.coalesce("uses", F.lit(0))).alias("taken")
        return self.rows.join(draw_counts, "row_id", "left").select(
            "doc_id", "size", "source_size", "target", sampled_words, "stream.source"
        )

    def documents(self) -> DataFrame:
        """Return each draw's ``shard``, ``epoch`` and full ``document``, shuffled within shards."""
        hashed_docs = self.docs.select(
            _row_hash().alias("content"), F.struct("*").alias("document")
        )
        # Deduplicate only repeated keys: grouping all rows would sort every text and prevent the
        # join from splitting skewed keys.
        duplicate_keys = (
            self.rows.groupBy("content").count().filter("count > 1").select("content")
        )
        distinct_docs = once_per_key(hashed_docs, F.col("content"), duplicate_keys)
        return (
            self.draws.join(distinct_docs, "content")
            .repartition("shard")
            .sortWithinPartitions("shard", "shuffle_key")
            .select("shard", "epoch", "document")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Mix rows of ``doc_id``, ``text`` and ``source`` according to each source's ``weight``.

    A budget of ``scale`` times the total word count is allocated to the sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Documents are never split, so each source ends within half a document of its target. The result
    is deterministic regardless of input partitioning.

    Null is treated as a regular source. Sources with a missing, null or non-positive weight are not
    sampled, and multiple weights for a source are summed. A null or blank text has size 0 and is
    never sampled. Duplicate rows are sampled independently. Empty input returns an empty mixture.
    """
    if scale < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "scale may not be negative, and epochs, blocks and shards not empty"
        )
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            F.struct("source").alias("stream"),
            _row_hash().alias("content"),
            word_count("text").alias("size"),
        )
    )
    sources, metrics = _compute_source_quotas(
        doc_sizes, weights, scale, max_epochs, block_words
    )
    num_shards = max(math.ceil((metrics["blocks"] or 0) / shard_blocks), 1)
    sources = broadcast_if_small(sources, metrics["bytes"])

    order = [F.xxhash64("content", F.lit(seed)), "content", "row_id"]
    rows = materialize(
        with_running_totals(doc_sizes, order, ["stream"], end=F.col("size")).join(
            sources, "stream"
        )
    )
    release(doc_sizes)

    # Assign each document to the block containing its midpoint. The last block ends at the target.
    midpoint = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size") / 2
    sampled = (
        rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter((F.col("size") > 0) & (midpoint < F.col("target")))
        .withColumn("block", F.floor(midpoint / block_words))
    )
    draws = sampled.join(
        _assign_blocks_to_shards(sources, num_shards, seed), ["block", "source_no"]
    ).select(
        "row_id",
        "content",
        "epoch",
        "shard",
        F.xxhash64("source_no", "end", "epoch", F.lit(seed)).alias("shuffle_key"),
    )
    return Mixture(docs, rows, draws)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, with null last."""
    ranked = with_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def word_count(col_name: str) -> Column:
    """Count tokens separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(col_name, F.lit(r"\S+")), F.lit(0)).cast("long")


def _compute_source_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: int,
    block_words: int,
) -> tuple[DataFrame, dict]:
    """Compute each ``stream``'s ``source_no``, ``source_size``, ``target`` and ``quota``.

    Also returns metrics with the total block count and the estimated broadcast size.
    """
    positive_weights = weights.filter(F.col("weight") > 0).groupBy(
        F.struct("source").alias("stream")
    )
    weighted_sources, metrics = materialize_with_metrics(
        doc_sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "stream",
            "left",
        ),
        sources=F.count("*"),
    )
    if metrics["sources"] > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")

    # Water-filling: sources saturate in order of capacity per weight. ``level`` is the words per
    # unit weight if all preceding sources are saturated; the true level is the maximum of these.
    weight = F.col("weight")
    capacity = F.when(weight.isNotNull(), F.col("source_size") * max_epochs).otherwise(
        0
    )
    global_window = Window.partitionBy()
    fill_window = global_window.orderBy(capacity / weight, "stream")
    remaining = F.sum("source_size").over(global_window) * scale - (
        F.sum(capacity).over(fill_window) - capacity
    )
    level = remaining / F.sum(weight).over(
        global_window.orderBy((capacity / weight).desc(), F.desc("stream"))
    )
    targets = weighted_sources.withColumn("level", level).select(
        "stream",
        F.row_number().over(global_window.orderBy("stream")).alias("source_no"),
        "source_size",
        F.least(
            capacity.cast("double"), weight * F.max("level").over(global_window)
        ).alias("target"),
    )
    quotas_and_metrics = materialize_with_metrics(
        targets.withColumn("quota", F.ceil(F.col("target") / block_words)),
        blocks=F.sum("quota"),
        bytes=F.sum(F.octet_length(F.col("stream").cast("string")) + _SOURCE_BYTES),
    )
    release(weighted_sources)
    return quotas_and_metrics


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign each ``block`` of each ``source_no`` to a ``shard``."""
    indices = F.sequence("first", F.col("first") + F.col("quota") - 1)
    block = permute_index(
        F.col("turn"), F.col("quota"), F.xxhash64("source_no", F.lit(seed))
    )
    return materialize(
        split_quotas(sources, num_shards, seed)
        .select("shard", "source_no", F.explode(indices).alias("turn"))
        .join(sources, "source_no")
        .select("shard", "source_no", block.alias("block"))
    )


def _row_hash() -> Column:
    """Return a 128-bit hash of all columns in a row, regardless of their types."""
    metadata = F.to_json(F.struct("*").withField("text", F.isnull("text")))
    return F.struct(
        F.xxhash64("text", metadata).alias("a"), F.xxhash64(metadata, "text").alias("b")
    )
