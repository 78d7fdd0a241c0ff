import json

import pandas as pd
import pytest
from pyspark.sql.functions import col

from earlywarn.cli import main
from earlywarn.inference import latest_risk, recent_inference_report
from earlywarn.results_sql import FLEET_LABEL_PROFILE
from earlywarn.storage import read_table
from tests.building import readings
from tests.comparing import assert_same_rows, run_sql


def test_inference_uses_recalibrated_thresholds(spark, tmp_path, odd_dir):
    readings_arg = f"--readings={odd_dir}/fleet_readings.parquet"
    thresholds_path = f"{tmp_path}/thresholds"
    log_args = [
        f"--score-log={odd_dir}/score_log.parquet",
        f"--saves={odd_dir}/threshold_saves.parquet",
    ]
    assert (
        main(
            ["recalibrate", readings_arg, *log_args, f"--thresholds={thresholds_path}"]
        )
        == 0
    )
    model_args = [
        f"--model={odd_dir}/stored_models.parquet",
        "--model-name=cpu",
        f"--model-thresholds={thresholds_path}",
    ]
    assert (
        main(["current-risk", readings_arg, *model_args, f"--result={tmp_path}/risk"])
        == 0
    )
    risk_row = (
        read_table(spark, f"{tmp_path}/risk").where(col("series_id") == "hot").first()
    )
    threshold_row = (
        read_table(spark, thresholds_path).where(col("series_id") == "hot").first()
    )
    assert risk_row.threshold == threshold_row.threshold != threshold_row.previous


def make_stored_model_args(data_dir):
    thresholds_arg = f"--model-thresholds={data_dir}/threshold_saves.parquet"
    return [
        f"--model={data_dir}/stored_models.parquet",
        "--model-name=cpu",
        thresholds_arg,
    ]


@pytest.mark.parametrize(
    ("command", "query"),
    [("recent-alerts", recent_inference_report), ("current-risk", latest_risk)],
)
def test_inference_commands_match_queries(
    spark, tmp_path, small_data_dir, command, query
):
    path_args = [
        f"--readings={small_data_dir}/cpu_readings.parquet",
        f"--result={tmp_path}",
    ]
    assert main([command, *path_args, *make_stored_model_args(small_data_dir)]) == 0
    assert_same_rows(read_table(spark, str(tmp_path)), query(spark, small_data_dir))


def test_profile_files_on_directory_matches_query(spark, tmp_path, small_data_dir):
    (tmp_path / "input").mkdir()
    for file_name, lines in pd.read_parquet(
        f"{small_data_dir}/fleet_csv.parquet"
    ).groupby("file_name"):
        (tmp_path / "input" / file_name).write_text(
            "\n".join(lines.sort_values("line_no").line)
        )
    assert (
        main(
            [
                "profile-files",
                f"--input={tmp_path}/input",
                f"--result={tmp_path}/profile",
            ]
        )
        == 0
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/profile"),
        run_sql(FLEET_LABEL_PROFILE, small_data_dir),
    )


def test_serve_fails_when_model_is_missing(spark, tmp_path, capsys):
    assert (
        main(
            [
                "serve",
                *(
                    f"--{option}={tmp_path}/{option}"
                    for option in ("model", "feed", "alerts", "state")
                ),
            ]
        )
        == 1
    )
    assert "nothing has been saved" in capsys.readouterr().err


def test_query_command_writes_result(spark, tmp_path, odd_dir):
    assert (
        main(
            ["query", "cadence_audit", f"--data-dir={odd_dir}", f"--result={tmp_path}"]
        )
        == 0
    )
    assert (
        read_table(spark, str(tmp_path))
        .where(col("series_id") == "copies")
        .first()
        .repeated_rows
        >= 699
    )
