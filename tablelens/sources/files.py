"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark treats files with these name prefixes as hidden and skips them.
HIDING_PREFIXES = ("_", ".")


class FolderEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str
    is_file: bool


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FolderEntry]:
    """Return a folder's direct children sorted by name, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return []
    entries = (
        (status.getPath().getName(), status.isFile())
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        FolderEntry(name, f"{path}/{name}", is_file) for name, is_file in entries
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_first_line(
    spark: SparkSession, path: str, skip_blank: bool = False
) -> tuple[str | None, int]:
    """Return the first line of a UTF-8 file (None if there is none) and an upper bound on its byte offset.

    ``skip_blank`` skips empty and space-only lines. The bound holds for both LF and CRLF line endings.
    """
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        lines = iter(
            getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None
        )
        max_offset = 0
        for line in lines:
            line_without_bom = (
                line if max_offset else line.removeprefix("\N{BYTE ORDER MARK}")
            )
            if line_without_bom.strip(" ") or not skip_blank:
                return line_without_bom, max_offset
            max_offset += len(f"{line}\r\n".encode())
        return None, max_offset
    finally:
        stream.close()


def find_visible_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any file in the folder that is visible to Spark, without listing the whole folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(HIDING_PREFIXES):
            return f"{folder}/{name}"
    return None


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a staged file or folder to its final path. Never overwrites an existing target."""
    file_system, hadoop_path = _resolve(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_hadoop_path(spark, staged), hadoop_path):
        raise OSError(f"could not rename {staged} to {target}")


def write_once(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> Callable[[], None] | None:
    """Call ``write`` on a hidden staging folder next to ``path`` and publish it, unless ``path`` already exists.

    Return a callback that deletes the folder if this call created it, otherwise None.
    """
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        return None
    with scratch_folder(spark, posixpath.dirname(path)) as staged:
        write(staged)
        publish(spark, staged, path)
    return lambda: file_system.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary path under ``parent`` and delete anything left there on exit."""
    path = f"{parent}/_scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve(spark, path)
        file_system.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
