"""Helpers that add columns and filter rows, handling arbitrary schemas, nulls and duplicates."""

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tagtide.operators.balance import broadcast_if_small
from tagtide.runtime.scratch import materialize_with_metrics, release

# Convert results to Arrow in batches of this size, since Python objects use far more memory.
_ROW_BATCH_SIZE = 256

# Per-key overhead in a broadcast table, excluding the key itself.
_KEY_BYTES = 64


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash that sorts by ``doc_id`` (nulls first).

    Rows are the same document only if both id and text match. The key is never null, so joins on
    it do not drop rows.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``rows`` as a top-level column."""
    struct_name = temp_column_name()
    return _flatten_struct(rows.withColumn(struct_name, struct_col), struct_name)


def join_lookup(rows: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, matching ``key`` to its first column and adding its other columns.

    Unmatched rows get nulls.
    """
    lookup_key, *value_columns = lookup_df.columns
    key_name = temp_column_name()
    struct_name = temp_column_name()
    packed_df = lookup_df.select(
        F.col(lookup_key).alias(key_name), F.struct(*value_columns).alias(struct_name)
    )
    joined_df = rows.withColumn(key_name, key).join(packed_df, key_name, "left")
    return _flatten_struct(joined_df.drop(key_name), struct_name)


def filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` on ``doc_id`` and ``text`` using ``filter_fn``, returning the original rows.

    Columns added by ``filter_fn`` cannot overwrite the columns of ``docs``.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    restored_row = F.col("row").withField("text", F.col("text"))
    return filter_fn(packed_df).select(restored_row.alias("row")).select("row.*")


def without_keys(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``key`` against the single-column DataFrame ``unwanted``.

    If ``unwanted`` is small enough to broadcast, ``rows`` is not shuffled.
    """
    key_name = temp_column_name()
    excluded_keys_df = _materialise_keys(unwanted, key_name)
    if excluded_keys_df is None:
        return rows
    return (
        rows.withColumn(key_name, key)
        .join(excluded_keys_df, key_name, "anti")
        .drop(key_name)
    )


def once_per_key(rows: DataFrame, key: Column, repeated: DataFrame) -> DataFrame:
    """Deduplicate on ``key``, keeping an arbitrary row for each duplicate key in ``repeated``.

    Only rows with those keys are aggregated, and each task emits one row per key.
    """
    key_name = temp_column_name()
    duplicate_keys_df = _materialise_keys(repeated, key_name)
    if duplicate_keys_df is None:
        return rows
    keyed_df = rows.withColumn(key_name, key)
    deduplicated_df = keyed_df.join(duplicate_keys_df, key_name, "semi").dropDuplicates(
        [key_name]
    )
    return (
        keyed_df.join(duplicate_keys_df, key_name, "anti")
        .union(deduplicated_df)
        .drop(key_name)
    )


def per_row(row_fn: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a row-level Python function as a UDF that runs on Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def iter_result_batches(arguments: pa.Array) -> Iterator[pa.Array]:
        yield pa.array([], arrow_type)
        for start in range(0, len(arguments), _ROW_BATCH_SIZE):
            fields = arguments.slice(start, _ROW_BATCH_SIZE).flatten()
            yield pa.array(
                list(map(row_fn, *(f.to_pylist() for f in fields))), arrow_type
            )

    @F.arrow_udf(return_type)
    def apply(arguments: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(iter_result_batches(arguments)))

    # The UDF is pure, but marking it nondeterministic stops Spark re-evaluating it in later filters.
    nondeterministic_udf = apply.asNondeterministic()
    return lambda *columns: nondeterministic_udf(F.struct(*columns))


def _materialise_keys(keys_df: DataFrame, key_name: str) -> DataFrame | None:
    """Materialize join keys as column ``key_name``, broadcasting if small. Return None if empty."""
    size_bytes = F.sum(F.octet_length(F.col(key_name).cast("string")) + _KEY_BYTES)
    materialized_df, metrics = materialize_with_metrics(
        keys_df.toDF(key_name), bytes=size_bytes
    )
    if not metrics["bytes"]:
        release(materialized_df)
        return None
    return broadcast_if_small(materialized_df, metrics["bytes"])


def _flatten_struct(rows: DataFrame, struct_name: str) -> DataFrame:
    fields = rows.schema[struct_name].dataType.names
    return rows.withColumns(
        {field: F.col(struct_name)[field] for field in fields}
    ).drop(struct_name)
