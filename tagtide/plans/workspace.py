"""Temporary storage for the tables and exports written by the built-in jobs."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.runtime.scratch import scratch_path
from tagtide.sinks.tables import Database, TableLayout, Table
from tagtide.sources.datasets import read_export_files
from tagtide.sources.landing import land_exports

# The built-in jobs use a fixed run timestamp so that their results are reproducible.
RUN_TIME = datetime(2021, 4, 12, 6, tzinfo=UTC)


class Workspace:
    """A temporary database and folder in shared scratch space, removed on application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = scratch_path(spark)
        self.export_folder = f"{self.folder}/export"
        self.database = Database(
            spark, f"tagtide_{uuid.uuid4().hex}", f"{self.folder}/tables"
        )

    def stored(self, layout: TableLayout, df: DataFrame) -> Table:
        """Return a workspace table seeded with ``df``."""
        table = self.database.table(layout)
        table.replace(df)
        return table

    def landing_folder(self, data_dir: str) -> str:
        """Write the expected export files to the workspace's landing folder and return its path."""
        folder = f"{self.folder}/landing"
        land_exports(read_export_files(self.spark, data_dir), folder)
        return folder
