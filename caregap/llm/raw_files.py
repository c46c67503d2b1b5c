"""File I/O from within Spark tasks, for formats that have no Spark data source.

Paths must be fully qualified (see :attr:`caregap.sources.files.Folder.qualified`) and on a
filesystem that Arrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def write_file_atomically(path: str, content: bytes) -> None:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    filesystem, file_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(file_path)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
