"""Compare corpus jobs with their equivalent SQL queries, where one exists."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest

from tagtide.jobs import load_equivalent_sql, get_module_jobs
from tagtide.llm import jobs
from tests.compare import assert_same_rows
from tests.llm.corpus import random_text, table

JOBS_WITH_SQL = {
    name: job for name, job in get_module_jobs(jobs).items() if load_equivalent_sql(job)
}


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    # Synthetic texts and vectors.
    base_text = random_text(1, 60)
    texts = [None, "", " \t", "Été x", "été X", "Été\nX"]
    texts += [base_text, base_text.upper(), f"{base_text} more"]
    items = [
        (10, base_text),
        (9, random_text(1, 12)),
        (9, "Été"),
        (2, None),
        (None, "more"),
    ]
    vectors = [
        [1.0, -0.3],
        None,
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        *[[0.5, 0.5]] * 8,
    ]
    tables = {
        "documents": table(spark, enumerate(texts)),
        "benchmark": table(spark, items, "item_id long, text string"),
        "embeddings": table(
            spark,
            zip(range(0, 999, 25), vectors),
            "vec_id long, embedding array<float>",
        ),
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["odd_corpus_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(request, spark, name, data):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = connection.sql(load_equivalent_sql(job)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)
