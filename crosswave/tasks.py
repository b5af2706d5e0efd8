"""Utilities for the few jobs that run Python on executors: package distribution and I/O for formats Spark lacks.

Tasks access these files through PyArrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
"""

import io
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from crosswave.storage import create_scratch_store, write_bytes

BUFFER_BYTES = 1 << 20
_sessions_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if sc in _sessions_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = create_scratch_store(spark).path("crosswave_tasks.zip")
    write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _sessions_with_package.add(sc)


def _get_filesystem_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe=':/@')}"
    )


def file_exists(uri: str) -> bool:
    """Return whether a fully written file exists at ``uri``."""
    file_system, path = _get_filesystem_and_path(uri)
    return file_system.get_file_info(path).is_file


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success. A task retry overwrites it with the same content."""
    file_system, path = _get_filesystem_and_path(uri)
    parent_dir, file_name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _get_filesystem_and_path(uri)
    return file_system.open_input_file(path)


def open_decompressed(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its extension indicates a codec."""
    file_system, path = _get_filesystem_and_path(uri)
    return file_system.open_input_stream(path)
