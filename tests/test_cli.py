from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise.cli import main
from lanewise.queries.catalogue import all_queries
from tests import building
from tests.building import DATE, NINE
from tests.comparing import list_data_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a helper that runs a CLI command on a single-recording dataset and returns (exit code, stdout)."""
    building.add_file(tmp_path, "cameras", building.cameras("camera1"))
    building.add_file(tmp_path, "object_classes", building.classes("tram"))
    building.add_file(tmp_path, "recordings", [building.recording()])
    building.add_file(
        tmp_path,
        "tracker_frames",
        [building.make_raw_frame(0, building.make_raw_box())],
    )

    def run_command(*args: str) -> tuple[int, str]:
        return (
            main([*args, "--data", str(tmp_path), "--lake", f"{tmp_path}/lake"]),
            capsys.readouterr().out,
        )

    return run_command


def test_pipeline_commands_succeed_in_sequence(run, tmp_path):
    video_path = Path(
        tmp_path, "footage", "camera1", f"Video_{DATE}", f"vid_{NINE}.mp4"
    )
    video_path.parent.mkdir(parents=True)
    video_path.touch()
    day = "2026-03-02"
    for args, expected_output in [
        (["announce", "--date", day, "--footage", f"{tmp_path}/footage/"], "no_file"),
        (["tail"], str(video_path)),
        (["follow"], ""),
        (["resume"], "done"),
        (["preprocess", "--date", day], "tram"),
        (["compact", day], ""),
        (["presence", day], "partial, 1 rows"),
        (["validate", day], "success"),
        (["report", day], "info"),
        (["refresh"], "missing"),
        (["aggregate", "--date", day], "tram"),
        (["backfill", day, day], "passed"),
        (["quarantine", "--periods", "10:00_11:00"], "tram"),
    ]:
        exit_code, output = run(*args)
        assert exit_code == 0 and expected_output in output, args


def test_nightly_run_succeeds(run):
    exit_code, output = run(
        "nightly",
        "--date",
        "2026-03-02",
        "--retry-delay",
        "0",
        "--stop-on-failed-check",
    )
    assert exit_code == 0 and "tram" in output


def test_missing_data_exits_with_code_one(run, caplog):
    assert run("validate", "2026-03-02") == (1, "")
    assert f"No folder for date {DATE}" in caplog.text


def test_nightly_run_fails_fast_on_missing_model(run, tmp_path, caplog):
    assert run("nightly", "--model", f"{tmp_path}/absent.onnx") == (1, "")
    assert "No model at" in caplog.text and not (tmp_path / "lake").exists()


def test_backfill_reports_failed_day_and_exits_with_code_one(run, lake):
    building.store_detections(lake, [building.make_detection()])
    building.add_corrupt_file(list_data_files(lake.detections.path)[0].parent, "double")
    exit_code, output = run("backfill", "2026-03-02", "2026-03-02")
    assert exit_code == 1 and "failed" in output


def test_query_command_writes_parquet(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "step_outcomes",
                "--data",
                awkward_dir,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert "recovered" in pq.read_table(tmp_path / "result")["status"].to_pylist()


def test_readme_lists_every_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in readme] == []
