"""Parse CSV exports into typed, validated records.

An export has one header record, and its fields map to the post columns by position. A field that
starts with a quote may contain commas, doubled quotes and line feeds; elsewhere a quote is a
literal character. Empty fields and missing trailing fields are null. A record is invalid if it has
extra fields, an unparseable value, or an unterminated quoted field. None of Spark's parse modes
accepts short records while rejecting long ones, so fields are split as strings and then validated.

The output contains the post columns and:

- ``file``: the full path of the source file.
- ``record_no``: the record's 1-based position in that file.
- ``fields``: the number of fields in the record.
- ``fault``: null for a valid record. Otherwise a struct of the ``reason``, the first invalid
  ``column_name`` with its ``raw_value``, and the raw ``record``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tagtide.functions.csv_fields import parse_value, split_raw_fields, unquote
from tagtide.schemas import POST, POST_COLUMNS
from tagtide.sources.csv_blocks import BLOCK_BYTES, read_raw_records


def read_records(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Parse and validate the files listed by ``file`` and ``size_bytes`` in ``files_df``.

    Files are split across tasks in blocks of ``block_bytes``, which does not affect the results.
    """
    values = (
        F.nullif(unquote(F.get("cells", index)), F.lit(""))
        for index in range(len(POST))
    )
    raw_df = (
        read_raw_records(files_df, block_bytes)
        .filter("record_no > 0")
        .withColumn("cells", split_raw_fields(F.col("record")))
        .withColumns({"fields": F.size("cells"), **dict(zip(POST_COLUMNS, values))})
    )
    return _validate_records(raw_df).select(
        "file", "record_no", "fields", *POST_COLUMNS, "fault"
    )


def _validate_records(raw_df: DataFrame) -> DataFrame:
    types = {
        field.name: field.dataType for field in POST if field.dataType != StringType()
    }
    parsed_columns = {name: F.col(f"parsed_{name}") for name in types}

    def get_error(name: str) -> Column:
        error = F.struct(
            F.lit(name).alias("column_name"), F.col(name).alias("raw_value")
        )
        return F.when(F.isnotnull(name) & F.isnull(parsed_columns[name]), error)

    has_extra_fields = F.col("fields") > len(POST)
    csv_error = F.when(F.col("unclosed"), "unclosed_quote").when(
        has_extra_fields, "extra_fields"
    )
    reason = F.coalesce(csv_error, F.when(F.isnotnull("first_invalid"), "bad_value"))
    fault = F.struct(
        reason.alias("reason"),
        "first_invalid.column_name",
        "first_invalid.raw_value",
        "record",
    )
    return (
        raw_df.withColumns(
            {f"parsed_{c}": parse_value(F.col(c), types[c]) for c in types}
        )
        .withColumn(
            "first_invalid",
            F.when(csv_error.isNull(), F.coalesce(*map(get_error, types))),
        )
        .withColumns({"fault": F.when(reason.isNotNull(), fault), **parsed_columns})
    )
