"""Registration of warehouse tables in the session catalog, so they can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flatstar.schemas import Table
from flatstar.sources.paths import StoragePath


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it doesn't exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {_build_location_clause(spark, location)}"
    )


def register_table(spark: SparkSession, database: str, table: Table, path: str) -> None:
    """Register an external table at `path` if it doesn't exist, then sync its partitions and refresh its metadata."""
    name = f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"
    partitioning = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partitioning} {_build_location_clause(spark, path)}"
    )
    if table.partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _quote_identifier(identifier: str) -> str:
    return "`{}`".format(identifier.replace("`", "``"))


def _build_location_clause(spark: SparkSession, path: str) -> str:
    qualified_path = str(StoragePath(spark, path))
    return "LOCATION '{}'".format(
        qualified_path.replace("\\", "\\\\").replace("'", "\\'")
    )
