"""Scans of the fleet tables with their fixed schemas.

``read_table`` reads one Parquet table with the declared schema, so Catalyst can
prune columns and push filters into the scan. ``check_table`` compares a
table's stored schema with the declared one and fails on a missing column or a
type mismatch; ``load_fleet_tables`` uses it to report what was read.
``read_jdbc_table`` reads the same tables from a live database in parallel
slices of a numeric key.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flotaspark.sources.schemas import FLEET_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class FleetTables:
    """Lazy accessor for the tables of one folder: ``FleetTables(spark, base).vehiculos``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def check_table(spark: SparkSession, base: str, name: str) -> T.StructType:
    """Fail unless the stored table has every declared column with its declared type.

    Reads only file metadata (the footers of all the table's files), not the rows.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(table_path(base, name)).schema
    except (PySparkException, Py4JJavaError) as error:
        if "MERGE" not in str(error).upper():
            raise
        raise SchemaMismatch(f"{name}: files store a column with different types") from error
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return SCHEMAS[name]


def load_fleet_tables(spark: SparkSession, base: str,
                      names: list[str] | None = None) -> DataFrame:
    """Check and read every fleet table; one row per table: tabla, filas, columnas.

    A missing table or column, or a column of another type, raises before any
    row is read. Row counts come from one aggregate per table (Parquet answers
    them from footers), unioned into a single job.
    """
    names = names or FLEET_TABLES
    for name in names:
        check_table(spark, base, name)
    # A global aggregate yields one row even for an empty table.
    parts = [
        read_table(spark, base, name)
        .agg(F.count(F.lit(1)).alias("filas"))
        .select(F.lit(name).alias("tabla"), "filas",
                F.lit(len(SCHEMAS[name].fields)).cast("int").alias("columnas"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    partition_column: str = "id", lower_bound: int = 0,
                    upper_bound: int = 1, num_partitions: int = 1) -> DataFrame:
    """Read one fleet table from a live database in ``num_partitions`` key slices.

    The result is cast to the declared schema. Needs the database's JDBC driver
    jar on the classpath; none ships with this package.
    """
    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[name].fields])


LOAD_FLEET_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS tabla, count(*) AS filas, {len(SCHEMAS[name].fields)} AS columnas FROM {name}"
    for name in FLEET_TABLES)
