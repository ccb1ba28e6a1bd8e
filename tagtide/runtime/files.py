"""Helpers for small control files and folder listings on any file system configured in Spark."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, with its scheme, so it resolves the same on every node."""
    return resolve_path(spark, path)[1].toString()


def from_uri(spark: SparkSession, uri: str) -> str:
    """Decode a percent-encoded URI into a path accepted by Spark's readers and writers."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def merge_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of ``source`` into ``target``, preserving relative paths. Safe to retry."""
    fs, source_root = resolve_path(spark, source)
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def merge(source_folder, target_folder) -> None:
        for entry in fs.listStatus(source_folder):
            source_path = entry.getPath()
            target_path = path_class(target_folder, source_path.getName())
            if entry.isDirectory() and fs.exists(target_path):
                merge(source_path, target_path)
            elif not fs.rename(source_path, target_path):
                raise OSError(f"Could not move {source_path} to {target_path}")

    merge(source_root, resolve_path(spark, target)[1])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
