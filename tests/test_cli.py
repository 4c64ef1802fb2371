"""Tests of the command-line interface."""

import pyarrow.parquet as pq
import pytest

from orgpulse.cli import main
from tests.support.rows import at, delivery, write_sources


@pytest.fixture
def folders(spark, tmp_path, target):
    events = [delivery(1, happened="2025-06-01"), delivery(2, happened="2025-06-02")]
    return [
        "--source",
        write_sources(tmp_path, product_events=events),
        "--target",
        target,
    ]


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "daily_run" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_flags(folders, tmp_path, target, capsys):
    output_dir = str(tmp_path / "result")
    main(["fct_org_daily_activity", *folders, "--today", "2025-06-03"])
    date_args = [
        "--first",
        "2025-06-02",
        "--last",
        "2025-06-02",
        "--today",
        "2025-06-04",
    ]
    main(["org_daily_backfill", *folders, *date_args, "--output", output_dir])

    load_timestamps = (
        pq.read_table(output_dir).sort_by("activity_date")["_loaded_at"].to_pylist()
    )
    assert load_timestamps == [at("2025-06-03 23:00"), at("2025-06-04 23:00")]

    capsys.readouterr()
    main(["unused_folders", "--target", target])
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert unused_dir.endswith("activity_date=2025-06-02")


def test_streaming_job_prints_its_result(folders, capsys):
    main(["stream_quality_monitor", *folders, "--files-per-batch", "1"])
    assert "2025-06-20 11:00:00" in capsys.readouterr().out


def test_strict_mode_fails_only_on_failed_checks(folders):
    main(["dq_freshness", *folders, "--strict", "--today", "2025-06-03"])
    with pytest.raises(SystemExit, match="dq_freshness reports failed checks"):
        main(["dq_freshness", *folders, "--strict", "--today", "2025-06-04"])


def test_backfill_requires_a_date_range(folders, capsys):
    with pytest.raises(SystemExit):
        main(["org_daily_backfill", *folders])
    assert "--first" in capsys.readouterr().err
