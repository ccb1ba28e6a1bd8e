"""Test every registered job against its equivalent SQL query."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagtide.jobs import load_equivalent_sql, discover_jobs
from tagtide.runtime import scratch
from tagtide.sinks.tables import Table
from tagtide.streaming.batch_table import BatchTable
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_equivalent_sql(job)]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected tests' jobs concurrently, since each uses only one core on small data.

    Each future returns the job's rows and the physical plans of its result and intermediate writes.
    """
    write_plans = defaultdict(str)

    def with_plan_capture(write_fn, df_arg_index):
        def wrapper(*args):
            df = args[df_arg_index]
            write_plans[df.sparkSession] += get_physical_plan(df.select("*"))
            return write_fn(*args)

        return wrapper

    def run_job(name, data_dir):
        session = spark.newSession()
        result_df = JOBS[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df) + write_plans.pop(
            session, ""
        )

    patch = pytest.MonkeyPatch()
    patch.setattr(
        scratch, "_through_table", with_plan_capture(scratch._through_table, 0)
    )
    patch.setattr(Table, "_arranged", with_plan_capture(Table._arranged, 1))
    patch.setattr(BatchTable, "_save", with_plan_capture(BatchTable._save, 1))

    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(request, outcomes, name, data):
    rows, plan = outcomes[name, data].result()
    assert rows.num_rows > 0
    assert_same_rows(
        rows, run_sql(load_equivalent_sql(JOBS[name]), request.getfixturevalue(data))
    )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(request, outcomes, name, data):
    rows, _ = outcomes[name, data].result()
    if name in JOBS_WITH_SQL:
        assert_same_rows(
            rows,
            run_sql(load_equivalent_sql(JOBS[name]), request.getfixturevalue(data)),
        )
    else:
        assert rows.num_rows == (1 if name == "run_status_report" else 0)


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
