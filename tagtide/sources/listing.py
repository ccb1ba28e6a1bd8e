"""Distributed file listing for paths, folders and globs. All listing runs on executors."""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.runtime.task_files import TaskFileSystem

# (path, size, None) for a file, or (path, None, remaining glob) for a folder.
_PathEntry = tuple[str, int | None, str | None]

_GLOB = re.compile(r"([^*?\[]*)/([^/]*[*?\[].*)", re.DOTALL)
_LISTING_BATCH_SIZE = 10_000


def list_files(inputs: DataFrame) -> DataFrame:
    """Return ``input``, ``file`` and ``size_bytes`` for every file matching an ``input``.

    An input is the full path of a file or folder, where ``*``, ``?`` and ``[...]`` match within a
    single path component. Folders are listed recursively without filtering by name. The subfolders
    of an input are distributed across tasks.
    """

    def expand(df: DataFrame, list_fn) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store = TaskFileSystem()
            for batch in batches:
                rows = zip(*batch.to_pydict().values())
                matches = (
                    (path, *entry)
                    for path, *args in rows
                    for entry in list_fn(store, *args)
                )
                while chunk := list(islice(matches, _LISTING_BATCH_SIZE)):
                    yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)

        return df.mapInArrow(expand_partition, df.schema)

    roots = inputs.select(
        "input",
        F.col("input").alias("file"),
        F.lit(None).cast("long").alias("size_bytes"),
        F.lit(None).cast("string").alias("glob"),
    )
    parallelism = inputs.sparkSession.sparkContext.defaultParallelism
    return expand(
        expand(roots, _list_first_level).repartition(parallelism), _list_recursive
    ).drop("glob")


def _list_first_level(
    store: TaskFileSystem, path: str, *_: None
) -> Iterator[_PathEntry]:
    file_info = store.describe(path)
    if file_info.is_file:
        yield path, file_info.size, None
    elif file_info.type == FileType.Directory:
        yield from _list_matching_children(store, path, "")
    elif glob_match := _GLOB.fullmatch(path):
        yield from _list_matching_children(store, *glob_match.groups())


def _list_recursive(
    store: TaskFileSystem, path: str, size: int | None, glob: str | None
) -> Iterator[_PathEntry]:
    if size is not None:
        yield path, size, None
    else:
        for child in _list_matching_children(store, path, glob):
            yield from _list_recursive(store, *child)


def _list_matching_children(
    store: TaskFileSystem, folder: str, glob: str
) -> Iterator[_PathEntry]:
    pattern, _, remaining_glob = glob.partition("/")
    for child in store.children(folder):
        if fnmatchcase(child.base_name, pattern or "*"):
            if child.type == FileType.Directory:
                yield f"{folder}/{child.base_name}", None, remaining_glob
            elif child.is_file and not remaining_glob:
                yield f"{folder}/{child.base_name}", child.size, None
