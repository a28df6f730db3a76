"""A file-based warehouse that stores each table as `<name>.parquet` under a root directory."""

from __future__ import annotations

import logging
import re
import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatstar.errors import FlatstarError, IncompleteTableError
from flatstar.functions.logic import is_among
from flatstar.operators.relational import join_null_safe
from flatstar.schemas import STAGED_OFFERS, STAGING, Table
from flatstar.session import run_concurrently
from flatstar.sources import catalog
from flatstar.sources.paths import StoragePath
from flatstar.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class Warehouse:
    """Reads and writes declared tables under `root`, which defaults to a new scratch directory.

    Plain Parquet has no transactions, so a marker file exists next to a table while it is being
    replaced or rewritten. If the job fails at any point, the table is detected as incomplete rather
    than treated as loaded. Concurrent writes to the same table are not supported.

    If `database` is set, the tables are also registered in the session catalog for SQL access.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.database = database

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists. Partial output of an interrupted `replace` counts as missing."""
        return (
            StoragePath(self.spark, self.path(table)).exists()
            and not self._replacing(table).exists()
        )

    def holds_rows(self, table: Table) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists(table) and not self.read(table).isEmpty()

    def size(self, table: Table) -> int:
        """Return the table size in bytes."""
        return StoragePath(self.spark, self.path(table)).size()

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. Raise if a replace or rewrite is incomplete."""
        if self._replacing(table).exists() or self._rewriting(table).exists():
            raise IncompleteTableError(
                f"the last write of {self.path(table)} did not finish; run it again"
            )
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self.path(table))
            .selectExpr(*table.columns)
        )

    def read_partitions_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in `df`."""
        return self.read(table).where(
            is_among(table.partition_by, get_partition_values(table, df))
        )

    def require_declared_layout(self, table: Table) -> None:
        """Raise unless the layout supports appends. Spark would ignore unpartitioned files next to new partitions."""
        table_path = StoragePath(self.spark, self.path(table))
        partition_col = table.partition_by
        if (
            table_path.is_file()
            or partition_col
            and table_path.count("[^_.]*") > table_path.count(f"{partition_col}=*")
        ):
            layout = (
                f"a folder divided by {partition_col}" if partition_col else "a folder"
            )
            raise FlatstarError(
                f"{self.path(table)} is not {layout}; name another target, which gets a copy that is"
            )

    def version(self, tables: Iterable[Table]) -> int:
        """Return a hash of the tables' file names, sizes and modification times, which changes on every write."""
        files = self.spark.read.load(
            [self.path(table) for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
        file_hash = F.xxhash64(
            F.substring_index("path", "/", -1), "length", "modificationTime"
        )
        return files.agg(F.bit_xor(file_hash)).first()[0] or 0

    def create(self, *tables: Table) -> None:
        """Create missing tables as empty tables and complete any interrupted rewrites."""

        def create_table(table: Table) -> None:
            self._finish_rewrite(table)
            if self.exists(table):
                self._register(table)
            else:
                self.truncate(table)

        run_concurrently(self.spark, [partial(create_table, table) for table in tables])

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, creating it if it doesn't exist."""
        self.replace(table, self._no_rows(table))

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        self._finish_rewrite(table)
        with self._replacing(table).marking():
            return self._write(table, df, "overwrite")

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Overwrite several tables concurrently and return their row counts."""
        counts = run_concurrently(
            self.spark,
            [partial(self.replace, table, df) for table, df in dfs_by_table.items()],
        )
        return dict(zip(dfs_by_table, counts))

    def store(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back. If `table` is a name, the schema is taken from `df`."""
        table_def = Table.like(table, df) if isinstance(table, str) else table
        self.replace(table_def, df)
        return self.read(table_def)

    def fill_if_empty(
        self, table: Table, build_df: Callable[[], DataFrame]
    ) -> int | None:
        """Write the result of `build_df` if the table is missing or empty. Return the row count, or None if skipped."""
        self._finish_rewrite(table)
        if self.holds_rows(table):
            log.info("%s holds rows and is left alone", table.name)
            return None
        return self.replace(table, build_df())

    def append(self, table: Table, df: DataFrame) -> int:
        """Append `df` to the table and return the number of rows written."""
        self.require_declared_layout(table)
        self._finish_rewrite(table)
        return self._write(table, df, "append")

    def replace_partitions(self, table: Table, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        The data is written to a pending table first. After a failure, the target is either unchanged or
        unreadable until the next write completes the overwrite.
        """
        if table.partition_by is None:
            raise ValueError(f"{table.name} is not partitioned")
        self._finish_rewrite(table)
        return self._swap_in(table, df)

    def replace_partition(self, table: Table, value: int | str, df: DataFrame) -> None:
        """Overwrite one partition with `df`, which may be empty. Unlike `replace_partitions`, this avoids a shuffle."""
        if not re.fullmatch(r"[\w-]+", str(value)):
            raise ValueError(f"{value!r} can't name a partition folder")
        self.require_declared_layout(table)
        partition_df = table.conform(
            df.withColumn(table.partition_by, F.lit(value))
        ).drop(table.partition_by)
        partition_df.write.parquet(
            f"{self.path(table)}/{table.partition_by}={value}", mode="overwrite"
        )
        self._register(table)

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table, or only the partitions present in `df`, with data derived from the table itself.

        Such data can't be recomputed after a failed overwrite, so it is written to a pending table first.
        The next write uses that copy to complete an interrupted rewrite.
        """
        if self.holds_rows(table):
            self._swap_in(table, df)
        else:
            self.append(table, df)

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows that match on `key_cols`. The key must determine the partition."""
        self.create(table)
        existing_df = (
            self.read_partitions_of(table, df)
            if table.partition_by
            else self.read(table)
        )
        self.rewrite(
            table,
            join_null_safe(
                existing_df, df.select(*key_cols), key_cols, "left_anti"
            ).union(table.conform(df)),
        )

    def delete(
        self, table: Table, keys: DataFrame, partitions: Collection[int]
    ) -> None:
        """Delete the rows that match `keys` from the given partitions."""
        if not partitions:
            return
        self.create(table)
        remaining_df = (
            self.read(table)
            .where(is_among(table.partition_by, partitions))
            .join(keys, keys.columns, "left_anti")
        )
        empty_partitions = set(partitions) - set(
            get_partition_values(table, remaining_df)
        )
        self.rewrite(table, remaining_df)
        for value in empty_partitions:
            self.replace_partition(table, value, self._no_rows(table))

    def _write(
        self, table: Table, df: DataFrame, mode: str, by_partition: bool = False
    ) -> int:
        df = table.conform(df)
        if table.partition_by:
            # Rebalance to avoid small files and to split large partitions across tasks.
            df = df.hint("rebalance", table.partition_by).sortWithinPartitions(
                table.partition_by, *table.sort_by
            )
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.option("partitionOverwriteMode", "dynamic" if by_partition else "static")
        # Use a random attempt ID: Hadoop commits all task files under that ID, including those left by a killed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self.path(table), mode=mode, partitionBy=table.partition_by)
        self._register(table)
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.path(table))
        return row_count

    def _swap_in(self, table: Table, df: DataFrame) -> int:
        if table.partition_by:
            self.require_declared_layout(table)
        row_count = self._pending().replace(table, df)
        self._swap_in_pending(table)
        return row_count

    def _finish_rewrite(self, table: Table) -> None:
        if self._rewriting(table).exists():
            self._swap_in_pending(table)

    def _swap_in_pending(self, table: Table) -> None:
        with self._rewriting(table).marking():
            self._write(
                table, self._pending().read(table), "overwrite", by_partition=True
            )

    def _register(self, table: Table) -> None:
        if self.database:
            catalog.register_table(self.spark, self.database, table, self.path(table))

    def _no_rows(self, table: Table) -> DataFrame:
        return table.conform(
            self.spark.range(0).selectExpr(
                *(f"NULL AS {name}" for name in table.columns)
            )
        )

    def _pending(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/_pending")

    def _replacing(self, table: Table) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_{table.name}.replacing")

    def _rewriting(self, table: Table) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_{table.name}.rewriting")


def create_target_warehouse(
    spark: SparkSession, target: str | None, source: str
) -> Warehouse:
    """Return the warehouse at `target`. Raise if it is the `source` directory, which the job must not modify."""
    if target and str(StoragePath(spark, target)) == str(StoragePath(spark, source)):
        raise ValueError(
            f"this job reads {source} and needs another folder as its target"
        )
    return Warehouse(spark, target)


def get_partition_values(table: Table, df: DataFrame) -> list:
    """Collect the distinct partition values in `df`. Spark's file index keeps as many on the driver anyway."""
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


def read_table(spark: SparkSession, warehouse_dir: str, table: Table) -> DataFrame:
    """Read a declared table from a warehouse directory."""
    if not warehouse_dir:
        raise ValueError(f"no folder given to read {table.name} from")
    return Warehouse(spark, warehouse_dir).read(table)


def read_staged(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read `staged_offers` from a warehouse directory, falling back to the `staging` table written by an import."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.exists(STAGED_OFFERS) or not warehouse.exists(STAGING):
        return read_table(spark, warehouse_dir, STAGED_OFFERS)
    return STAGED_OFFERS.conform(warehouse.read(STAGING))
