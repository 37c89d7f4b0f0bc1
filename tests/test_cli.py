from pathlib import Path

import pytest

from tests.support import rows
from waytrace import cli
from waytrace.plans import questions


def test_result_is_printed(spark, sample, capsys):
    cli.main(["most_active_users", sample, "--k", "1"])
    assert "|128 " in capsys.readouterr().out


def test_passes_typed_options_to_job_and_saves_result(spark, sample, tmp_path):
    options = ["--user-id", "128", "--year", "2009", "--no-bridge-activities"]
    cli.main(["path_distance", sample, *options, "--save", f"{tmp_path}/out"])
    expected = questions.path_distance(
        spark, sample, "128", "walk", 2009, bridge_activities=False
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(expected) != [(0.0,)]


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_gap_alerts", "landing"])
    assert "--target" in capsys.readouterr().err


def test_every_job_is_in_the_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
