"""Helpers for building small test inputs and reading them in plain Python."""

import csv
import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tagtide import schemas
from tagtide.sinks.tables import Table

TABLE_SCHEMAS = {
    "tweets": schemas.POST,
    "tweet_feed": schemas.DELIVERY,
    "export_files": schemas.EXPORT_FILE,
    "earlier_counts": schemas.TAG_COUNT,
    "tracked_tags": schemas.TRACKED_TAG,
    "account_labels": schemas.ACCOUNT_LABEL,
}
HEADER = ",".join(schemas.POST_COLUMNS) + "\n"


def at(text: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD HH:MM:SS`` as a UTC timestamp in 2021."""
    return datetime.fromisoformat(f"2021-{text}").replace(tzinfo=UTC)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``; omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, name: str, rows: list[dict]):
    """Build a DataFrame with the schema of input table ``name``; omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def posts_from_texts(spark, texts):
    """Build a DataFrame of posts with only the text column populated."""
    return make_df(spark, "tweets", [{"text": text} for text in texts])


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def csv_fields(post: dict) -> list[str]:
    """Format ``post`` as the 16 fields of a CSV export record."""

    def format_value(value) -> str:
        if isinstance(value, datetime):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return "" if value is None else str(value)

    return [format_value(post.get(name)) for name in schemas.POST_COLUMNS]


def csv_record(
    fields: list[str], ending: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Format one record using the standard library's CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerow(fields)
    return buffer.getvalue()[:-1] + ending


def export(*posts: dict) -> str:
    """Return the contents of a CSV export of ``posts``, including the header."""
    return HEADER + "".join(csv_record(csv_fields(post)) for post in posts)


def fold_case(text: str | None) -> str:
    """Lowercase ``text`` using the library's rules for İ and Σ."""
    return (text or "").replace("İ", "i").replace("Σ", "σ").lower()


def expected_mentions(post: dict) -> list[str]:
    """Extract a post's hashtag mentions without Spark."""
    column_tags = re.findall(r"'([a-z0-9_]+)'", fold_case(post.get("hashtags")))
    text_tags = re.findall(r"#([a-z0-9_]+)", fold_case(post.get("text")))
    return [tag for tag in column_tags + text_tags if len(tag) > 1]


def load_posts(data_dir: str) -> list[dict]:
    """Load the tweets table as dicts, adding each post's ``mentions`` and set of ``tags``."""
    posts = pq.read_table(f"{data_dir}/tweets.parquet").to_pylist()
    return [
        {**p, "mentions": expected_mentions(p), "tags": set(expected_mentions(p))}
        for p in posts
    ]


def get_physical_plan(df) -> str:
    """Return the physical plan; after an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def interrupt_rewrite(monkeypatch, table_name: str, action) -> None:
    """Run ``action``, interrupting it between clearing and refilling the table's day partitions."""
    original_move_in = Table.move_in

    def failing_move_in(table, folder):
        if table.layout.name == table_name:
            raise InterruptedError
        original_move_in(table, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "move_in", failing_move_in)
        action()
