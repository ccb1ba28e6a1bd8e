"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    """doc data row node group size count term position words content stream end first
    text_hash range_no entry block origin part a.b""".split()
)


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with clashing names, which operators must tolerate and leave unchanged."""
    return rows.withColumns(
        {name: F.lit("theirs") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def assert_clashing_columns_kept(rows) -> None:
    assert all(row[name] == "theirs" for row in rows for name in CLASHING_COLUMNS)


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as row tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))
