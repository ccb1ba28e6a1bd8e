"""Predefined corpus jobs: each applies one operator to a whole input table and returns a report.

Reports contain counts and SHA-256 digests instead of raw text, so they are small, can be compared
between runs, and can be shared without exposing the text.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm import chat
from tagtide.llm.decontamination import mark_contamination
from tagtide.llm.html_text import extract_text
from tagtide.llm.identifiers import KINDS
from tagtide.llm.language import fit_dictionaries, identify_languages
from tagtide.llm.mixing import Mixture, assign_cyclic_weights, mix_sources
from tagtide.llm.near_duplicates import group_near_duplicates
from tagtide.llm.repeats import remove_duplicate_substrings
from tagtide.llm.sanitising import sanitise
from tagtide.llm.sharding import assign_shards
from tagtide.llm.vector_search import VectorFile

SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, either a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind and all spans that sanitising replaces."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_revealing_terms"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth vector.

    Components are scaled by 256 and floored, so scores are integers. They are exact up to 2**53.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    neighbours = VectorFile.build(vectors, max_k=5).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus, cycling source weights 3, 1, 2, capped at two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), scale=1.5, max_epochs=2
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the training mixture, with its source's target."""
    return build_training_mixture(read_table(spark, data_dir, "documents")).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed and kept per document after deduplicating 100-byte substrings."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words hit and items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return mark_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of the turns and loss text parsed from each formatted conversation."""
    return audit_chat_format(read_table(spark, data_dir, "conversations"))


def audit_chat_format(turns: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Round-trip ``turns`` through the chat format to show that nothing was lost or injected."""
    formatted = F.col("formatted")
    parsed = F.col("read")
    lines = F.transform(
        parsed, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts = (
        chat.format_conversations(turns, max_turns=max_turns)
        .withColumn("read", chat.parse_turns(formatted, F.col("continued_role")))
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.size(parsed).cast("long").alias("n_turns"),
            F.array_join(lines, "").alias("turns"),
            chat.extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
            F.length(formatted).cast("long").alias("formatted_chars"),
        )
    )
    single_part = parts.filter(F.col("n_parts") == 1).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    multi_part = parts.filter(F.col("n_parts") > 1).repartition("conv_id")
    multi_part = multi_part.sortWithinPartitions("conv_id", "part")
    return single_part.unionByName(
        multi_part.mapInArrow(_hash_conversation_parts, single_part.schema.toNullable())
    )


def _hash_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash the sorted parts of long conversations incrementally; SQL can only hash whole values."""
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            if row["part"] == 0:
                turns_hash = hashlib.sha256()
                loss_hash = hashlib.sha256()
                n_turns = loss_chars = formatted_chars = 0
            turns_hash.update(row["turns"].encode())
            loss_hash.update(row["loss"].encode())
            n_turns += row["n_turns"]
            loss_chars += len(row["loss"])
            formatted_chars += row["formatted_chars"]
            if row["part"] == row["n_parts"] - 1:
                yield pa.record_batch(
                    {
                        "conv_id": batch["conv_id"].slice(row_index, 1),
                        "n_turns": [n_turns],
                        "turns_sha256": [turns_hash.hexdigest()],
                        "loss_chars": [loss_chars],
                        "loss_sha256": [loss_hash.hexdigest()],
                        "formatted_chars": [formatted_chars],
                    }
                )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, balanced by ``rows`` to within one row."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata, metadata.columns, SHARDS).select(
        *metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(0)
    )
    predictions = identify_languages(
        docs, fit_dictionaries(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(docs, shingle_words=3, threshold=0.85)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
