"""Test the command-line interface."""

import pytest

from flatstar.cli import main
from flatstar.jobs import all_jobs
from tests.builders import make_csv_text, record

pytestmark = pytest.mark.usefixtures("spark")


def test_next_snapshot_is_merged_in_place_and_validated(spark, tmp_path):
    source = tmp_path / "offers.csv"
    target = str(tmp_path / "warehouse")
    source.write_text(make_csv_text([record()]))
    assert main(["build", "--source", str(source), "--target", target]) == 0
    source.write_text(
        make_csv_text([record(), record(month="February", city_name="Sopot")])
    )
    assert (
        main(["build", "--source", str(source), "--target", target, "--step", "import"])
        == 0
    )
    for job in ("fact_merge_new_offers", "validation_suite"):
        assert main(["run", job, "--data", target, "--target", target]) == 0
    summary_df = spark.read.parquet(f"{target}/validation_summary.parquet")
    assert summary_df.select("checked", "passed").distinct().collect() == [(2, True)]


def test_failure_returns_exit_code_one_and_logs_reason(tmp_path, caplog):
    assert (
        main(["build", "--source", str(tmp_path / "absent"), "--target", str(tmp_path)])
        == 1
    )
    assert "step 'import' failed" in caplog.text
    assert main(["build", "--target", str(tmp_path), "--step", "everything"]) == 1
    assert "unknown step" in caplog.text


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    output = capsys.readouterr().out
    assert all(
        f"  {name}(" in output and job.__doc__ for name, job in all_jobs().items()
    )
