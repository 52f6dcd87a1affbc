"""CSV exports at fixed paths, where a standard CSV reader sees each current row exactly once.

Files are written to a staging folder and published only once they are all complete. The previous export
is first moved to the staging area, so old and new files never mix; it is not deleted.
A manifest of written file names distinguishes this library's files from any others in the same folder.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridtide import files
from gridtide.sinks.tables import get_schema_ddl
from gridtide.sources import csv_dialect


class CsvExporter:
    """Writes CSV files with headers. Timestamps, numeric precision, nulls, quotes and line breaks round-trip.

    ``staging`` must be a folder dedicated to this export, outside ``path`` but on the same file system.
    """

    def __init__(self, spark: SparkSession, path: str, staging: str):
        self.spark = spark
        self.path = str(path)
        self._staging = str(staging)

    def read(self, schema: str) -> DataFrame:
        """Read all CSV files under the export path recursively."""
        reader = self.spark.read.schema(schema).options(**csv_dialect.READ_OPTIONS)
        return reader.csv(self.path, recursiveFileLookup=True, pathGlobFilter="*.csv")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the previous export with ``rows`` and read them back. If interrupted, call again to recover."""
        spark = self.spark
        staged_dir, archive_dir = (
            files.join(self._staging, "data", uuid.uuid4().hex) for _ in range(2)
        )
        rows.write.options(**csv_dialect.WRITE_OPTIONS).csv(staged_dir)
        new_files, existing_files = (
            files.list_dir(spark, folder, hidden=True)
            for folder in (staged_dir, self.path)
        )
        version, tracked_files = self._last_record()
        old_files = [name for name in existing_files if name in tracked_files]
        manifest = json.dumps({"number": version + 1, "names": old_files + new_files})
        files.create_text(
            spark,
            files.join(self._staging, "records", f"{version + 1:010d}.json"),
            manifest,
        )

        if old_files and old_files == existing_files:
            files.rename(spark, self.path, archive_dir)
        if not files.exists(spark, self.path):
            files.rename(spark, staged_dir, self.path)
        else:
            for source, target, names in (
                (self.path, archive_dir, old_files),
                (staged_dir, self.path, new_files),
            ):
                for name in names:
                    files.rename(
                        spark, files.join(source, name), files.join(target, name)
                    )
        return self.read(get_schema_ddl(rows))

    def _last_record(self) -> tuple[int, set[str]]:
        path = files.find_last_file(
            self.spark, files.join(self._staging, "records"), ".json"
        )
        manifest = (
            json.loads(files.read_text(self.spark, path))
            if path
            else {"number": 0, "names": []}
        )
        return manifest["number"], set(manifest["names"])
