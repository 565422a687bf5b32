"""Table sets published as whole versions.

A store is a folder with one folder per version. A version holds the tables that
changed and, once all of them are written, the file ``PUBLISHED``; readers take the
newest version that has it, so they see the whole old set or the whole new one. The
file names the folder that the version builds on: tables that did not change are read
from there, so nothing is copied, and older versions stay readable. A store takes one
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flotaspark.sources.schemas import FLEET_TABLES, SCHEMAS
from flotaspark.sources.sinks import file_system, finished_folders, mark_finished, write_table
from flotaspark.sources.tables import FleetTables, table_path

MARKER = "PUBLISHED"


def current_version(spark: SparkSession, store: str) -> str | None:
    """Folder name of the newest published version, or None."""
    return max(finished_folders(spark, store, MARKER), default=None)


def publish_table_set(spark: SparkSession, store: str, base: str,
                      tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as the next version of ``store`` and show it to readers.

    ``base`` is the folder that the other tables are read from: a folder of tables, or a
    version. If any write fails, readers still see the version before.
    """
    last = current_version(spark, store)
    version = f"v{int(last[1:13]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        write_table(df, table_path(f"{store}/{version}", name), name if name in SCHEMAS else None)
    mark_finished(spark, f"{store}/{version}", MARKER, base)
    return version


def published_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Where table ``name`` of the version in ``folder`` lies: there, or in what it builds on."""
    while True:
        path = table_path(folder, name)
        fs, marker = file_system(spark, f"{folder}/{MARKER}")
        if not fs.exists(marker) or fs.exists(file_system(spark, path)[1]):
            return path
        folder = spark.read.text(f"{folder}/{MARKER}", wholetext=True).first()[0]


class PublishedTables(FleetTables):
    """The tables of one version of a store (default: the newest), read like a folder's."""

    def __init__(self, spark: SparkSession, store: str, version: str | None = None):
        super().__init__(spark, f"{store}/{version or current_version(spark, store)}")

    def path(self, name: str) -> str:
        return published_folder(self.spark, self.base, name)

    def paths(self) -> dict[str, str]:
        return {name: self.path(name) for name in FLEET_TABLES}


def fleet_tables(spark: SparkSession, base: str) -> FleetTables:
    """The tables of ``base``, a folder of Parquet tables or a store."""
    stored = current_version(spark, base)
    return PublishedTables(spark, base, stored) if stored else FleetTables(spark, base)
