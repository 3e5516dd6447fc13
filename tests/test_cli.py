"""Tests for the command-line interface."""

import pytest

from fitwright.cli import STREAMING_JOBS, main
from fitwright.plans import get_plan_catalog
from fitwright.sources.tables import load_table
from fitwright.streaming.adverts import fit_high_price_model
from tests.helpers import read_output


def test_list_shows_every_plan_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_plan_catalog().keys() | STREAMING_JOBS.keys()


def test_run_writes_result_and_reports_to_output_dir(spark, data_dir, tmp_path):
    main(["run", "medal_lines_load", "--data", data_dir, "--output", str(tmp_path)])
    result, medals, quarantine = (
        read_output(tmp_path, name) for name in ("result", "medals", "quarantine")
    )
    assert set(medals.line_id) == set(result.line_id[result.well_formed])
    assert set(quarantine.line_id) == set(result.line_id[~result.well_formed])
    assert list(quarantine) == ["line_id", "file_name", "line_no", "raw_line"]


def test_run_without_output_dir_prints_rows(spark, data_dir, capsys):
    main(["run", "sorted_head_and_tail", "--data", data_dir])
    assert "sort_position" in capsys.readouterr().out


def test_stream_processes_all_available_input(spark, data_root, tmp_path):
    ads_df = load_table(spark, str(data_root / "sf0.001"), "car_ads")
    ads_df.write.parquet(f"{tmp_path}/inbox")
    fit_high_price_model(ads_df).save(spark, f"{tmp_path}/model")
    command = [
        "stream",
        "score_adverts",
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/job",
    ]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--model", f"{tmp_path}/model"])
    assert len(read_output(tmp_path, "job/table")) == ads_df.count()
