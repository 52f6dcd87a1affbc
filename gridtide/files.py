"""Directory listing and small-file I/O on any file system Spark supports (local, HDFS, object stores)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path parts with slashes, keeping a scheme such as ``s3a://`` intact."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_in_dir(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether a fully qualified path is under ``folder``, which may be unqualified."""
    return path.startswith(join(qualify_path(spark, folder), ""))


def list_dir(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """List a directory's sorted entry names; empty if it is missing. Set ``hidden`` to include hidden entries."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if hidden or not name.startswith((".", "_")))


def find_last_file(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the path of the lexicographically last file in ``folder`` with the given suffix, or None."""
    fs, pattern = _get_fs_and_path(
        spark, join(re.sub(r"[][{}*?\\]", r"\\\g<0>", folder), f"*{suffix}")
    )
    matches = fs.globStatus(pattern) or []
    return (
        join(folder, matches[len(matches) - 1].getPath().getName())
        if len(matches)
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
    fs, target = _get_fs_and_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if the destination already exists."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def ensure_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` and delete it recursively on exit."""
    folder = ensure_dir(spark, join(parent, f"scratch-{uuid.uuid4().hex}"))
    try:
        yield folder
    finally:
        remove(spark, folder)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Only use this on paths created by the current job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
