"""An exact self-join of sets by Jaccard similarity.

With items sorted by ascending frequency, two similar sets must share an item in their prefixes
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Sets are therefore compared only within
buckets keyed by a prefix item and a size class. Oversized buckets are split by the next shared
item (Wang, Li and Feng, 2012), and a bitmap filter (Sandes, Teodoro and Melo, 2020) prunes most
remaining candidates before their overlap is counted. Identical sets are deduplicated first. Sets
are stored as one row per item throughout, so no set has to fit in a single task.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.numbers import floor_div
from tagtide.operators.balance import attach, spread
from tagtide.operators.ranking import with_row_numbers
from tagtide.runtime.scratch import materialize, materialize_with_count

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]

# Splitting a bucket multiplies its entries, and stops paying off at about this many per set.
_MIN_ENTRIES_TO_SPLIT = 2000


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int, max_bucket_size: int = 500
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` items and similarity >= ``threshold``.

    ``members`` holds distinct rows of ``owner`` and ``item``. Returns ``owner_a`` < ``owner_b``,
    their ``shared`` item count and their ``similarity``. Buckets with more than
    ``max_bucket_size`` sets are split, which affects performance but not the result.
    """
    members = materialize(members)
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2))
    )
    signatures = materialize(
        members.groupBy("owner")
        .agg(
            fingerprint.alias("fingerprint"),
            F.count("*").alias("size"),
            *_bitmap_aggregates(),
        )
        .filter(F.col("size") >= min_size)
    )
    sets = materialize(
        signatures.groupBy("fingerprint", "size", *_BITMAP_WORDS).agg(
            F.min("owner").alias("owner"), F.count("*").alias("copies")
        )
    )
    duplicates = sets.filter("copies > 1").select("owner", "owner", "size", F.lit(1.0))
    pairs = _find_similar_distinct_sets(
        sets, members, threshold, min_size, max_bucket_size
    ).union(duplicates)

    representatives = sets.select("fingerprint", F.col("owner").alias("stand_in"))
    owner_mapping = signatures.join(representatives, "fingerprint").select(
        "stand_in", "owner"
    )
    return (
        spread(pairs.join(owner_mapping.toDF("owner_a", "a"), "owner_a"))
        .join(owner_mapping.toDF("owner_b", "b"), "owner_b")
        .filter("owner_a != owner_b OR a < b")
        .select(F.least("a", "b"), F.greatest("a", "b"), "shared", "similarity")
        .toDF("owner_a", "owner_b", "shared", "similarity")
    )


def _find_similar_distinct_sets(
    sets: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    min_size: int,
    max_bucket_size: int,
) -> DataFrame:
    item_counts = members.groupBy("item").agg(F.count("*").alias("owners"))
    items = attach(
        members.join(sets.select("owner", "size"), "owner"), item_counts, "item"
    )
    ranked = with_row_numbers(items, ["owners", "item"], ["owner"]).filter("owners > 1")
    entries = _build_bucket_entries(ranked, threshold, min_size, max_bucket_size)
    enriched_entries = materialize(
        entries.join(sets.drop("fingerprint", "copies"), "owner")
    )

    overlap = F.col("shared")
    union_size = F.col("sizes") - overlap
    return (
        _candidates(enriched_entries, threshold, max_bucket_size)
        .join(members.toDF("owner_a", "item"), "owner_a")
        .join(members.toDF("owner_b", "item"), ["owner_b", "item"])
        .groupBy("owner_a", "owner_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            "owner_a", "owner_b", overlap, (overlap / union_size).alias("similarity")
        )
    )


def _max_symmetric_difference(total_size: Column, threshold: Fraction) -> Column:
    """Return the maximum symmetric difference size of two similar sets, given their total size."""
    ratio = (1 - threshold) / (1 + threshold)
    return floor_div(total_size * ratio.numerator, ratio.denominator)


def _bitmap_aggregates() -> list[Column]:
    """Return aggregates that build an XOR bitmap in which each item flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the symmetric difference size.
    """
    bit = F.pmod(F.hash("item"), 64 * len(_BITMAP_WORDS))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    return [
        F.bit_xor(F.when(F.shiftright(bit, 6) == word, mask).otherwise(0)).alias(name)
        for word, name in enumerate(_BITMAP_WORDS)
    ]


def _build_bucket_entries(
    ranked: DataFrame, threshold: Fraction, min_size: int, max_bucket_size: int
) -> DataFrame:
    """Build the prefix index: ``bucket``, ``owner`` and the number of prefix items ``skipped``.

    The smaller set of a pair can skip fewer items than the larger; ``as_smaller`` flags entries
    within that limit. Buckets of sets that share many items, but too few to be similar, have no
    such entries.
    """
    size, position = F.col("size"), F.col("position")
    max_distance = 1 - threshold
    skip_limit = floor_div(size * max_distance.numerator, max_distance.denominator)
    max_depth = math.ceil(threshold * min_size)
    prefixes = materialize(
        ranked.filter(position <= skip_limit + max_depth).select(
            "owner", "size", "item", "position"
        )
    )

    # Size classes are wider than the size ratio of similar sets, so also indexing each set in the
    # class below its own guarantees that a pair is compared in the class of its smaller set.
    base = 1.01 / threshold
    own_class = F.floor(F.log(base, size))
    in_own_class = F.col("size_class") == own_class

    def assign_buckets(df: DataFrame, parent_bucket_col: str, depth: int) -> DataFrame:
        return df.select(
            F.xxhash64(parent_bucket_col, "item").alias("bucket"),
            "owner",
            "size_class",
            (position - depth).alias("skipped"),
            (
                in_own_class
                & (position - depth <= _max_symmetric_difference(size, threshold))
            ).alias("as_smaller"),
        )

    exploded = prefixes.withColumn(
        "size_class", F.explode(F.array(own_class, own_class - 1))
    )
    entries = assign_buckets(
        exploded.filter(position <= skip_limit + 1), "size_class", depth=1
    )
    leaf_entries = []
    for depth in range(2, max_depth + 1):
        max_set_size = (
            float(_max_skips(depth) / max_distance) if max_distance else math.inf
        )
        splittable = entries.filter(
            F.pow(F.lit(base), F.col("size_class") + 1) <= max_set_size
        )
        counts = splittable.filter("as_smaller").groupBy("bucket").count()
        oversized, num_oversized = materialize_with_count(
            counts.filter(F.col("count") > max_bucket_size)
        )
        if not num_oversized:
            break
        leaf_entries.append(entries.join(oversized, "bucket", "left_anti"))
        entries = materialize(
            entries.join(oversized, "bucket", "left_semi")
            .join(prefixes, "owner")
            .filter((position - depth).between(F.col("skipped"), skip_limit))
            .transform(assign_buckets, "bucket", depth)
        )
    return reduce(DataFrame.unionByName, leaf_entries, entries).drop("size_class")


def _max_skips(depth: int) -> int:
    """Return how many items a set can skip without exceeding the entry limit at ``depth``."""
    skips = 0
    while math.comb(skips + 1 + depth, depth) <= _MIN_ENTRIES_TO_SPLIT:
        skips += 1
    return skips


def _candidates(
    entries: DataFrame, threshold: Fraction, max_bucket_size: int
) -> DataFrame:
    """Return candidate pairs that share a bucket and pass the bitmap and positional filters.

    Buckets that still exceed ``max_bucket_size`` are split into blocks, and each pair of blocks
    gets its own join key.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("load"), F.max("as_smaller").alias("viable")
    )
    num_blocks = F.ceil(F.col("load") / max_bucket_size)
    salted = attach(
        entries, bucket_stats.filter("viable AND load > 1"), "bucket"
    ).select(
        *entries.columns,
        F.pmod(F.xxhash64("owner"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{word}").bitwiseXOR(F.col(f"b.{word}")))
        for word in _BITMAP_WORDS
    )
    skipped_a = F.col("a.skipped")
    skipped_b = F.col("b.skipped")
    suffix_size_diff = F.abs(
        (F.col("a.size") - skipped_a) - (F.col("b.size") - skipped_b)
    )
    min_difference = F.greatest(
        hamming_distance, skipped_a + skipped_b + suffix_size_diff
    )
    return (
        salted.filter("as_smaller")
        .alias("a")
        .join(
            salted.toDF(*entries.columns, "other", "own").alias("b"),
            ["bucket", "own", "other"],
        )
        .filter(F.struct("a.size", "a.owner") < F.struct("b.size", "b.owner"))
        .filter(min_difference <= _max_symmetric_difference(total_size, threshold))
        .select("a.owner", "b.owner", total_size)
        .toDF("owner_a", "owner_b", "sizes")
        .distinct()
    )
