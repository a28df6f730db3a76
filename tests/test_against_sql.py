"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

import importlib
import importlib.util

import pytest

from flatstar.jobs import PACKAGES, get_package_jobs
from flatstar.star import queries as star
from flatstar.star import sql as star_sql
from tests.compare import assert_matches_sql, get_physical_plan


def find_jobs_with_sql():
    for package in PACKAGES:
        if importlib.util.find_spec(f"flatstar.{package}.sql"):
            statements = vars(importlib.import_module(f"flatstar.{package}.sql"))
            for name, job in get_package_jobs(package).items():
                if name.upper() in statements:
                    yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize(("job", "statement"), list(find_jobs_with_sql()))
def test_job_matches_sql_without_cross_joins_or_python_udfs(
    spark, small_dir, job, statement, written_plans
):
    result_df = job(spark, small_dir)
    assert_matches_sql(result_df, small_dir, statement)
    for _, plan in [*written_plans, (None, get_physical_plan(result_df))]:
        assert (
            "CartesianProduct" not in plan
            and "NestedLoopJoin" not in plan
            and "BatchEvalPython" not in plan
        )


@pytest.mark.parametrize(
    ("job", "key", "statement"),
    [
        pytest.param(
            star.build_dim_location,
            "location_key",
            star_sql.LOCATION_MEMBERS,
            id="location",
        ),
        pytest.param(
            star.build_dim_property,
            "property_key",
            star_sql.PROPERTY_MEMBERS,
            id="property",
        ),
    ],
)
def test_dimension_matches_sql_with_sequential_surrogate_keys(
    spark, small_dir, job, key, statement
):
    result_df = job(spark, small_dir)
    assert_matches_sql(result_df.drop(key), small_dir, statement)
    keys = sorted(row[key] for row in result_df.collect())
    assert keys == list(range(1, len(keys) + 1))


def test_label_dimensions_have_independent_key_sequences(spark, small_dir):
    result_df = star.build_label_dimensions(spark, small_dir)
    assert_matches_sql(result_df.drop("member_key"), small_dir, star_sql.LABEL_MEMBERS)
    for _, keys in result_df.toPandas().groupby("dimension")["member_key"]:
        assert sorted(keys) == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    ("job", "key", "statement"),
    [
        pytest.param(
            star.dim_location_upsert,
            "location_key",
            star_sql.UPSERTED_LOCATION_MEMBERS,
            id="location",
        ),
        pytest.param(
            star.dim_property_append,
            "property_key",
            star_sql.APPENDED_PROPERTY_MEMBERS,
            id="property",
        ),
    ],
)
def test_dimension_update_preserves_keys_and_is_idempotent(
    spark, small_dir, tmp_path, job, key, statement
):
    result_df = job(spark, small_dir, tmp_path)
    assert_matches_sql(result_df.drop(key), small_dir, statement)
    rows = result_df.collect()
    existing_rows = [row for row in rows if row.stored_key is not None]
    new_keys = [row[key] for row in rows if row.stored_key is None]
    assert all(row[key] == row.stored_key for row in existing_rows)
    assert len(set(new_keys)) == len(new_keys) and min(new_keys) > max(
        row.stored_key for row in existing_rows
    )

    members = set(result_df.drop("stored_key", "action").collect())
    rerun_df = job(spark, small_dir, tmp_path)
    assert rerun_df.where("stored_key IS NULL").isEmpty()
    assert set(rerun_df.drop("stored_key", "action").collect()) == members
