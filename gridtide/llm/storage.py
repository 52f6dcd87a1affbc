"""Binary file output from Spark tasks, safe against task retries and executor loss.

Each task attempt writes hidden staging files with unique names. Only files from the attempts
that Spark accepted are published, once the whole job has succeeded.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from gridtide import files


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its full path. Raise if it already contains published files."""
    if files.list_dir(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    return files.ensure_dir(spark, output_dir)


def open_staging_file(output_dir: str) -> tuple[str, pa.NativeFile]:
    """Create a hidden staging file in ``output_dir`` and return its name and output stream."""
    name = f".{uuid.uuid4().hex}.draft"
    filesystem, fs_path = locate(files.join(output_dir, name))
    return name, filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def publish(
    spark: SparkSession, output_dir: str, staging_files: Iterable[str], suffix: str
) -> list[str]:
    """Rename completed staging files to shards, numbered in the given order, and return the shard names."""
    shard_names = []
    for index, staging_file in enumerate(staging_files):
        shard_names.append(f"shard-{index:07d}{suffix}")
        files.rename(
            spark,
            files.join(output_dir, staging_file),
            files.join(output_dir, shard_names[-1]),
        )
    return shard_names
