"""Test warehouse table writes and recovery from interrupted writes."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flatstar.errors import IncompleteTableError
from flatstar.schemas import Table
from flatstar.sources.scratch import materialize
from flatstar.sources.warehouse import Warehouse
from tests.builders import list_data_files, frame

PARTITIONED_TABLE = Table(
    "divided", {"part": "int", "name": "string", "value": "int"}, partition_by="part"
)
UNPARTITIONED_TABLE = Table("whole", PARTITIONED_TABLE.columns)
ROWS = [(1, "a", 1), (1, None, 2), (2, "b", 3)]


def read_sorted_rows(warehouse, table):
    return sorted(warehouse.read(table).collect(), key=lambda row: row.value)


def test_table_is_treated_as_empty_after_failed_replace(spark, warehouse):
    failing_df = spark.range(3).select(
        F.lit(1).alias("part"),
        F.lit("a").alias("name"),
        (1 / F.col("id")).alias("value"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(UNPARTITIONED_TABLE, failing_df)
    with pytest.raises(IncompleteTableError):
        warehouse.read(UNPARTITIONED_TABLE)
    assert (
        warehouse.fill_if_empty(
            UNPARTITIONED_TABLE, lambda: frame(spark, UNPARTITIONED_TABLE, ROWS)
        )
        == 3
    )
    assert warehouse.fill_if_empty(UNPARTITIONED_TABLE, lambda: failing_df) is None
    assert read_sorted_rows(warehouse, UNPARTITIONED_TABLE) == ROWS


def test_append_does_not_commit_stale_files_from_killed_write(spark, warehouse):
    warehouse.replace(
        UNPARTITIONED_TABLE, frame(spark, UNPARTITIONED_TABLE, ROWS[:1]).coalesce(1)
    )
    (data_file,) = list_data_files(warehouse.path(UNPARTITIONED_TABLE))
    stale_task_dir = Path(
        warehouse.path(UNPARTITIONED_TABLE), "_temporary", "0", "task_1_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(data_file, stale_task_dir / "part-left-behind.parquet")
    warehouse.append(UNPARTITIONED_TABLE, frame(spark, UNPARTITIONED_TABLE, ROWS[1:]))
    assert read_sorted_rows(warehouse, UNPARTITIONED_TABLE) == ROWS


def test_writes_large_partition_to_multiple_files_and_small_partition_to_one(
    spark, warehouse, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "int(id % 1000 = 0) AS part", "'a' AS name", "id AS value"
    )
    assert warehouse.replace(PARTITIONED_TABLE, df) == 50_000
    large_file_count, small_file_count = (
        len(list_data_files(f"{warehouse.path(PARTITIONED_TABLE)}/part={part}"))
        for part in (0, 1)
    )
    assert large_file_count >= 4 and small_file_count == 1


def test_upsert_matches_null_keys_and_leaves_other_partitions_untouched(
    spark, warehouse
):
    warehouse.upsert(
        PARTITIONED_TABLE, frame(spark, PARTITIONED_TABLE, ROWS), ["part", "name"]
    )
    untouched_files = list_data_files(f"{warehouse.path(PARTITIONED_TABLE)}/part=2")
    warehouse.upsert(
        PARTITIONED_TABLE,
        frame(spark, PARTITIONED_TABLE, [(1, None, 4), (3, "c", 5)]),
        ["part", "name"],
    )
    assert read_sorted_rows(warehouse, PARTITIONED_TABLE) == [
        (1, "a", 1),
        (2, "b", 3),
        (1, None, 4),
        (3, "c", 5),
    ]
    assert untouched_files and untouched_files <= list_data_files(
        warehouse.path(PARTITIONED_TABLE)
    )


@pytest.mark.parametrize(
    ("table", "lost"),
    [(PARTITIONED_TABLE, "part=1"), (UNPARTITIONED_TABLE, "")],
    ids=["divided", "whole"],
)
def test_upsert_interrupted_after_deleting_old_files_loses_no_data(
    spark, warehouse, monkeypatch, table, lost
):
    def interrupt_after_delete(*args, **kwargs):
        shutil.rmtree(Path(warehouse.path(table), lost))
        raise InterruptedError

    warehouse.replace(table, frame(spark, table, ROWS))
    monkeypatch.setattr(warehouse, "_write", interrupt_after_delete)
    with pytest.raises(InterruptedError):
        warehouse.upsert(table, frame(spark, table, [(1, "a", 9)]), ["part", "name"])

    restarted_warehouse = Warehouse(spark, warehouse.root)
    with pytest.raises(IncompleteTableError):
        restarted_warehouse.read(table)
    restarted_warehouse.create(table)
    assert read_sorted_rows(restarted_warehouse, table) == [*ROWS[1:], (1, "a", 9)]


def test_delete_can_empty_a_partition(spark, warehouse):
    warehouse.replace(PARTITIONED_TABLE, frame(spark, PARTITIONED_TABLE, ROWS))
    warehouse.delete(
        PARTITIONED_TABLE, spark.sql("SELECT explode(array('a', 'b')) AS name"), [1, 2]
    )
    assert read_sorted_rows(warehouse, PARTITIONED_TABLE) == [(1, None, 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
