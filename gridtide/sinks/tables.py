"""Output tables with atomic overwrite and append.

Spark's ``overwrite`` mode deletes the old rows before the new ones exist. Here every write goes to
a new folder under ``data/`` and ends by adding a small manifest to ``commits/`` that lists the active
folders. A job that fails before committing changes nothing visible to readers and is safe to retry.
Data from earlier runs is never deleted; ``superseded_folders`` lists the folders eligible for cleanup.

Concurrent writers to the same table are not supported.
"""

import itertools
import json
import uuid
from collections import defaultdict, deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gridtide import files
from gridtide.sources.landed import create_empty_df


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its folders by partition and the ID of the last committed micro-batch."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    batch_id: int | None = None


class RetentionPolicy:
    """Limits a long run's disk usage by expiring snapshots that the run itself wrote and superseded.

    The last ``states`` superseded snapshots of each table are retained so that in-flight reads can finish.
    """

    def __init__(self, states: int):
        self._states = states
        self._made: set[str] = set()
        self._superseded: dict[str, deque[list[str]]] = defaultdict(deque)

    def note(
        self, table: "Table", made: Collection[str], superseded: Collection[str]
    ) -> None:
        """Record the paths a commit created and superseded, then delete expired paths written by this run."""
        self._made.update(made)
        pending_deletes = self._superseded[table.path]
        pending_deletes.append([path for path in superseded if path in self._made])
        while len(pending_deletes) > self._states:
            for path in pending_deletes.popleft():
                self._made.remove(path)
                files.remove(table.spark, path)


class Table:
    """A Parquet table. If no ``schema`` is declared, the schema of the latest write is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        retention: RetentionPolicy | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._retention = retention

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a declared schema is empty until its first write."""
        current = self._current()
        return self._read(current, current.folders)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self._commit(self._current(), {"all": self._write(rows)}, rows)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed.

        Folders are compacted in levels, like carries in a binary counter, so n batches leave at most log2(n) + 1.
        """
        current = self._current()
        if self._includes(current, batch_id) or rows.isEmpty():
            return
        levels_to_compact = list(
            itertools.takewhile(
                current.folders.__contains__, map(str, itertools.count())
            )
        )
        merged_df = (
            self._read(current, levels_to_compact).unionByName(rows)
            if levels_to_compact
            else rows
        )
        retained_folders = {
            partition: folder
            for partition, folder in current.folders.items()
            if partition not in levels_to_compact
        }
        self._commit(
            current,
            {**retained_folders, str(len(levels_to_compact)): self._write(merged_df)},
            rows,
            batch_id,
        )

    def folders(self) -> list[str]:
        """Return the current snapshot's data folders, for tools that read the files directly."""
        return [self._locate(folder) for folder in self._current().folders.values()]

    def superseded_folders(self) -> list[str]:
        """Return folders from superseded or failed writes. They are safe to delete while no job is using the table."""
        in_use = set(self._current().folders.values())
        partly_in_use = {folder.partition("/")[0] for folder in in_use} - in_use
        existing_folders = (
            set(files.list_dir(self.spark, self._locate())) - partly_in_use
        )
        for folder in partly_in_use:
            existing_folders.update(
                f"{folder}/{partition}"
                for partition in files.list_dir(self.spark, self._locate(folder))
            )
        return [self._locate(folder) for folder in sorted(existing_folders - in_use)]

    def _locate(self, *segments: str) -> str:
        return files.join(self.path, "data", *segments)

    def _commit_path(self, version: int) -> str:
        return files.join(self.path, "commits", f"{version:010d}.json")

    def _current(self) -> Commit:
        latest_path = files.find_last_file(
            self.spark, files.join(self.path, "commits"), ".json"
        )
        return (
            Commit(**json.loads(files.read_text(self.spark, latest_path)))
            if latest_path
            else Commit()
        )

    def _includes(self, current: Commit, batch_id: int | None) -> bool:
        """Check if the batch is committed. A restart replays only the last batch; an older ID means a lost checkpoint."""
        if batch_id is None or current.batch_id is None:
            return False
        if batch_id < current.batch_id:
            raise ValueError(
                f"{self.path} is at batch {current.batch_id}, but the stream is at batch {batch_id}"
            )
        return batch_id == current.batch_id

    def _read(self, current: Commit, partitions: Collection[str]) -> DataFrame:
        schema = self.schema or current.schema
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [self._locate(current.folders[partition]) for partition in partitions]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = uuid.uuid4().hex
        rows.write.parquet(
            self._locate(folder), partitionBy=partition_by, compression="zstd"
        )
        return folder

    def _commit(
        self,
        current: Commit,
        folders: dict[str, str],
        rows: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        batch_id = current.batch_id if batch_id is None else batch_id
        commit = Commit(current.number + 1, folders, get_schema_ddl(rows), batch_id)
        files.create_text(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        if self._retention:
            old_paths = self._paths_of(current)
            new_paths = self._paths_of(commit)
            self._retention.note(
                self, made=new_paths - old_paths, superseded=old_paths - new_paths
            )

    def _paths_of(self, commit: Commit) -> set[str]:
        """Return all paths a snapshot depends on: its commit file, data folders and the parents of partition folders."""
        folders = {
            name
            for folder in commit.folders.values()
            for name in (folder, folder.partition("/")[0])
        }
        return {self._commit_path(commit.number), *map(self._locate, folders)}


def get_schema_ddl(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
