"""Path and file utilities backed by each path's Hadoop FileSystem."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Restarts rely on the success marker, so writers enable it even if the cluster disables it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PARQUET_MAGIC = b"PAR1"


def join_path(path: str, name: str) -> str:
    """Join a directory path and a child name."""
    return f"{path.rstrip('/')}/{name}"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path that must not be overwritten already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output path already exists: {path}")


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *other_paths: str | None
) -> None:
    """Raise `ValueError` if overwriting `output_path` would delete any of `other_paths`."""
    output_prefix = join_path(qualify_path(spark, output_path), "")
    for path in filter(None, other_paths):
        if join_path(qualify_path(spark, path), "").startswith(output_prefix):
            raise ValueError(f"The output {output_path} would replace {path}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    return [
        status.getPath().getName()
        for status in _glob_status(spark, join_path(path, "*"))
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_parquet(spark: SparkSession, pattern: str) -> bool:
    """Detect Parquet from a `.parquet` suffix or the magic bytes of the first data file."""
    if pattern.rstrip("/").endswith(".parquet"):
        return True
    fs, _ = resolve(spark, pattern)
    data_files = _list_data_files(fs, _glob_status(spark, pattern))
    first_file = next(
        (file for file in data_files if file.getLen() >= len(_PARQUET_MAGIC)), None
    )
    if first_file is None:
        return False
    with closing(fs.open(first_file.getPath())) as stream:
        return stream.readInt() == int.from_bytes(_PARQUET_MAGIC, "big")


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files under a path or glob pattern."""
    fs, _ = resolve(spark, pattern)
    matches = _glob_status(spark, pattern)
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def listing_digest(spark: SparkSession, pattern: str) -> str:
    """Hash the paths, sizes and modification times of the data files under a path."""
    fs, _ = resolve(spark, pattern)
    listing = sorted(
        (file.getPath().toString(), file.getLen(), file.getModificationTime())
        for file in _list_data_files(fs, _glob_status(spark, pattern))
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in place. A reader may find it half-written."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    require_path_absent(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text_file(spark, temp_path, text)
    fs, hadoop_path = resolve(spark, path)
    if not fs.rename(resolve(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not create {path}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory that is deleted on application exit, leaving `parent` intact."""
    path = join_path(parent, f"starsift-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _list_data_files(fs, statuses) -> Iterator:
    for status in statuses:
        hadoop_path = status.getPath()
        if hadoop_path.getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from _list_data_files(fs, fs.listStatus(hadoop_path))
        else:
            yield status


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or []
