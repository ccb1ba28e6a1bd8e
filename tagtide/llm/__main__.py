"""Run a built-in corpus job: ``python -m tagtide.llm JOB --data FOLDER``."""

import argparse

from tagtide.jobs import get_module_jobs
from tagtide.llm import jobs
from tagtide.runtime.session import build_session


def main() -> None:
    """Run the job specified on the command line."""
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="python -m tagtide.llm", description=jobs.__doc__
    )
    parser.add_argument("job", choices=sorted(available_jobs))
    parser.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else show a few"
    )
    arguments = parser.parse_args()
    result_df = available_jobs[arguments.job](build_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
