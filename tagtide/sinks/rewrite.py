"""Crash-safe rewrites of tables from their own data.

Overwriting Parquet partitions is not atomic, so an interruption could lose the only copy of a row.
New files are therefore staged in their final layout and recorded in a journal. Only then are the
old day partitions cleared and the staged files moved in, so each row is written once. Jobs call
:func:`recover_rewrite` before reading to complete any rewrite committed by an earlier run.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tagtide.runtime import files
from tagtide.sinks.tables import NOTE_FILE, Table


@dataclass(frozen=True)
class Replacement:
    """Rows that overwrite a table's partitions for ``days``, or the whole table if that is None.

    If given, ``note`` is written to the table's note file in the same commit.
    """

    table: Table
    rows: DataFrame
    days: Collection[date | None] | None = None
    note: str | None = None


def rewrite_atomically(*replacements: Replacement) -> None:
    """Apply all ``replacements`` or none. Their rows may be derived from the target tables."""
    tables = [replacement.table for replacement in replacements]
    spark = tables[0].spark
    staging_root = f"{tables[0].location}.staged-{uuid.uuid4().hex}"
    for change in replacements:
        staging_folder = f"{staging_root}/{change.table.layout.name}"
        change.table.write_aside(change.rows, staging_folder)
        if change.note is not None:
            files.write_text(spark, f"{staging_folder}/{NOTE_FILE}", change.note)
        days = (
            None
            if change.days is None
            else [day and day.isoformat() for day in change.days]
        )
        entry = json.dumps({"staging": staging_root, "days": days})
        files.write_text(spark, change.table.journal_path, entry + "\n")
    # This marker file is the single commit point for all tables in the rewrite.
    files.write_text(spark, f"{staging_root}/committed", "")
    recover_rewrite(*tables)
    fs, hadoop_path = files.resolve_path(spark, staging_root)
    fs.delete(hadoop_path, True)


def recover_rewrite(*tables: Table) -> None:
    """Roll forward each table's committed but unfinished rewrite, whichever job started it."""
    for table in tables:
        spark = table.spark
        journal = files.read_text(spark, table.journal_path)
        # A trailing newline indicates that the journal entry was fully written.
        if not journal.endswith("\n"):
            continue
        entry = json.loads(journal)
        staging_folder = f"{entry['staging']}/{table.layout.name}"
        if files.exists(spark, f"{entry['staging']}/committed"):
            if not files.exists(spark, f"{staging_folder}.cleared"):
                days = entry["days"]
                table.clear(
                    None
                    if days is None
                    else [d and date.fromisoformat(d) for d in days]
                )
                files.write_text(spark, f"{staging_folder}.cleared", "")
            table.move_in(staging_folder)
        files.write_text(spark, table.journal_path, "")
