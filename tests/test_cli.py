"""Test the CLI commands using the shared Spark session. All input files are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from assaylake import catalog, cli
from assaylake.plans.dashboard import read_if_exists
from assaylake.quality.rules import RuleType
from assaylake.sources.tables import DELETE_SCHEMA, literal_table
from tests.support import (
    HEADER,
    make_change,
    change_table,
    csv_line,
    make_rule_entry,
    raw_table,
    rows_of,
    make_suite_json,
    txn,
    write_files,
)


@pytest.fixture
def command(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([*map(str, args), "--lake", lake.root])


def test_missing_input_exits_with_code_one_before_any_write(
    command, tmp_path, suite_path, lake
):
    assert command("run", tmp_path / "absent.csv", "--suite", suite_path) == 1
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    "line",
    [
        "run in",
        "run in --suite s.json --format table --screened",
        "check in --suite s.json --csv-option sep=;",
        "stream ingest in --suite s.json",
    ],
)
def test_rejects_invalid_option_combinations(command, line):
    with pytest.raises(SystemExit, match="2"):
        command(*line.split())


def test_csv_options_are_passed_to_reader(command, tmp_path, suite_path):
    Path(suite_path).write_text(
        make_suite_json(
            make_rule_entry(RuleType.HAS_TYPE, "b", type_list=["FloatType"])
        )
    )
    export_dir = write_files(tmp_path / "in", {"1.csv": ["a;b", "1;2"]})
    options = "--csv-option", "sep=;", "--csv-option", "schema=a int, b float"
    assert (
        command(
            "check", export_dir, "--suite", suite_path, "--format", "export", *options
        )
        == 0
    )


def test_run_succeeds_with_missing_suite_and_show_prints_results(
    command, tmp_path, capsys, caplog
):
    landing_dir = write_files(
        tmp_path / "in", {"1.csv": [HEADER, csv_line(1, amount="12.5")]}
    )
    assert command("run", landing_dir, "--suite", tmp_path / "absent.json") == 0
    assert "CRITICAL" in caplog.text
    assert command("show") == 0
    output = capsys.readouterr().out
    for text in ("20,0000", "12,5000", "12.5000", "missing", "latest.html"):
        assert text in output


@pytest.mark.parametrize(("region", "code"), [("Asia", 0), ("0", 3)])
def test_check_exit_code_reflects_validation_result(
    command, tmp_path, suite_path, lake, region, code
):
    landing_dir = write_files(
        tmp_path / "in", {"1.csv": [HEADER, csv_line(1, location_region=region)]}
    )
    assert (
        command("check", landing_dir, "--suite", suite_path, "--format", "export")
        == code
    )
    assert [path.name for path in Path(lake.root).iterdir()] == ["quality"]


def test_append_succeeds_after_compaction(spark, command, tmp_path, lake, capsys):
    raw_path = str(tmp_path / "raw")
    for day in (1, 2, 3):
        raw_table(spark, txn(day, arrived_at=datetime(2024, 1, day))).write.parquet(
            raw_path, "append"
        )
        assert command("append", raw_path) == 0
        if day == 2:
            assert command("compact") == 0
    for keep, expected_unused in [(3, 0), (1, 2)]:
        assert command("unused", "--keep", keep) == 0
        assert len(capsys.readouterr().out.splitlines()) == expected_unused
    silver_df = read_if_exists(spark, lake.silver)
    assert (
        rows_of(silver_df, "txn_id") == [(1,), (2,), (3,)]
        and len(silver_df.inputFiles()) == 2
    )


def test_merge_requires_base_and_withdraw_deletes_merged_rows(
    spark, command, tmp_path, lake
):
    raw_path = str(tmp_path / "raw")
    changes_path = str(tmp_path / "changes")
    raw_table(spark, txn(1)).write.parquet(raw_path)
    change_table(
        spark, make_change(1, datetime(2024, 1, 1), 1, amount="3")
    ).write.parquet(changes_path)
    assert command("merge", changes_path) == 1
    assert command("merge", changes_path, "--base", raw_path) == 0
    assert rows_of(read_if_exists(spark, lake.top_sales), "amount") == [("3,0000",)]

    delete_row = (1, datetime(2024, 1, 2), 1, datetime(2024, 1, 2))
    deletes_path = str(tmp_path / "deletes")
    literal_table(spark, [delete_row], DELETE_SCHEMA).write.parquet(deletes_path)
    assert command("withdraw", deletes_path) == 0
    assert all(
        read_if_exists(spark, path).isEmpty() for path in (lake.silver, lake.top_sales)
    )


def test_stream_routes_by_given_suite_and_terminates(
    spark, command, tmp_path, suite_path, lake
):
    landing_dir = str(tmp_path / "landing")
    raw_table(spark, txn(1, location_region="0"), txn(2, channel=None)).write.parquet(
        landing_dir
    )
    Path(suite_path).write_text(
        make_suite_json(make_rule_entry(RuleType.NOT_NULL, "channel"))
    )
    assert (
        command("stream", "route", landing_dir, "--suite", tmp_path / "absent.json")
        == 3
    )
    assert (
        command(
            "stream",
            "route",
            landing_dir,
            "--suite",
            suite_path,
            "--files-per-batch",
            1,
        )
        == 0
    )
    assert rows_of(read_if_exists(spark, lake.silver), "txn_id") == [(1,)]
    assert rows_of(read_if_exists(spark, lake.quarantine), "reasons") == [
        ("channel_null",)
    ]


@pytest.mark.usefixtures("command")
def test_queries_can_be_listed_and_run_by_name(spark, data_dir, lake, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.QUERIES)
    assert cli.main(["query", "silver_preview", data_dir, "--save-as", lake.root]) == 0
    assert spark.read.parquet(lake.root).count() == 100
