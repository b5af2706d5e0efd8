"""Hadoop file system utilities and scratch directories shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crosswave.errors import InputError


def join_path(root: str, *parts: str) -> str:
    """Join the segments of a local path or a URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, with scheme and absolute path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def require_path_exists(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``InputError`` if ``location`` doesn't exist, using ``description`` to name the missing input."""
    if not exists(spark, location):
        raise InputError(f"{description} not found: {location}")


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of an output directory. Raise if it isn't empty, to avoid overwriting data."""
    if list_names(spark, folder):
        raise InputError(f"the output folder is not empty: {folder}")
    return qualify_path(spark, folder)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or []
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_file_prefixes(
    spark: SparkSession, locations: Iterable[str], max_bytes: int
) -> Iterator[bytes]:
    """Yield up to ``max_bytes`` from the start of each file, decompressed if its extension matches a codec."""
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    for location in locations:
        file_system, path = _get_filesystem_and_path(spark, location)
        codec = codecs.getCodec(path)
        raw_stream = file_system.open(path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            yield bytes(stream.readNBytes(max_bytes))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    write_bytes(spark, location, text.encode())


def concatenate_files(
    spark: SparkSession, sources: Iterable[str], location: str, prefix: bytes = b""
) -> None:
    """Write ``prefix`` to ``location``, then stream each source file into it in order."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, True)) as target:
        target.write(bytearray(prefix))
        for source in sources:
            source_file_system, source_path = _get_filesystem_and_path(spark, source)
            with closing(source_file_system.open(source_path)) as stream:
                stream.transferTo(target)


def commit_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    folder, name = location.rsplit("/", 1)
    temp_path = join_path(folder, f".{name}.{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, temp_path)[1], path
    ):
        raise FileExistsError(f"{location} was committed by another writer")


@dataclass(frozen=True)
class Store:
    """A destination for job output: a root directory and the catalog database for its tables."""

    root: str
    database: str = "default"

    def path(self, *parts: str) -> str:
        """Return a path under the root directory."""
        return join_path(self.root, *parts)

    def table(self, name: str) -> str:
        """Return the qualified catalog name of a table."""
        return f"`{self.database}`.`{name}`"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="crosswave-"))
    return context.getCheckpointDir()


def create_scratch_store(spark: SparkSession) -> Store:
    """Create a store with a unique database name in the checkpoint directory. It is deleted on application exit."""
    name = f"crosswave_{uuid.uuid4().hex}"
    root = join_path(get_checkpoint_dir(spark), name)
    file_system, path = _get_filesystem_and_path(spark, root)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return Store(root, name)


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a new scratch store and delete it when the context exits."""
    store = create_scratch_store(spark)
    try:
        yield store
    finally:
        file_system, path = _get_filesystem_and_path(spark, store.root)
        file_system.delete(path, True)


def materialise(df: DataFrame, scratch: Store | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to a scratch store (a new one by default), where it survives executor loss."""
    spark = df.sparkSession
    path = (scratch or create_scratch_store(spark)).path(uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
