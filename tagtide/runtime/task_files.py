"""File access from executor tasks, where Python cannot use the Hadoop FileSystem API."""

import io
import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

_FULL_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_BUFFER_BYTES = 1024**2


class TaskFileSystem:
    """Accesses local, HDFS, S3, GCS and Azure files by qualified path (``files.qualify_path``)."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[FileSystem, str]] = {}

    def describe(self, path: str) -> FileInfo:
        """Return file metadata for ``path``, which need not exist."""
        fs, fs_path = self._resolve(path)
        return fs.get_file_info(fs_path)

    def children(self, folder: str) -> list[FileInfo]:
        """List the entries directly under ``folder``."""
        fs, fs_path = self._resolve(folder)
        return fs.get_file_info(FileSelector(fs_path, allow_not_found=True))

    def open(self, path: str, compressed: bool = False) -> io.BufferedReader:
        """Open a file for reading. With ``compressed``, the stream is not seekable."""
        fs, fs_path = self._resolve(path)
        stream = (
            fs.open_input_stream(fs_path) if compressed else fs.open_input_file(fs_path)
        )
        return io.BufferedReader(stream, _BUFFER_BYTES)

    def write(self, path: str, content: bytes | pa.Buffer) -> None:
        """Write a file atomically via a temporary file, so a failed task can be retried safely."""
        fs, fs_path = self._resolve(path)
        folder = fs_path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, fs_path)

    def _resolve(self, path: str) -> tuple[FileSystem, str]:
        scheme, authority, uri_path = _FULL_PATH.fullmatch(path).groups("")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in self._stores:
            self._stores[root_uri] = FileSystem.from_uri(root_uri)
        fs, base_path = self._stores[root_uri]
        return fs, base_path.rstrip("/") + uri_path
