import pytest

from starcast import cli
from starcast.sources.outputs import read_output


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_jobs_but_not_helpers():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("full_study", "run_lambda_search", "stream_weekly_rmse")
    )
    assert "sort_out_lines" not in help_text and "read_table" not in help_text


def test_show_prints_saved_result(odd_dir, tmp_path, capsys):
    cli.main(["dataset_profile", "--data-dir", odd_dir, "--save-to", str(tmp_path)])
    job_stdout = capsys.readouterr().out
    cli.main(["show", "--folder", str(tmp_path), "--table", "result"])
    assert "holdout_ratings" in job_stdout and capsys.readouterr().out == job_stdout


def test_accepts_individual_table_paths(spark, odd_dir, tmp_path):
    tables = {"train": "ratings", "test": "holdout_ratings", "movies": "movies"}
    path_args = [
        f"--{option}={odd_dir}/{table}.parquet" for option, table in tables.items()
    ]
    cli.main(
        [
            "run_lambda_search",
            *path_args,
            "--out-dir",
            str(tmp_path),
            "--lams",
            "1",
            "50",
        ]
    )
    assert read_output(spark, str(tmp_path)).count("error_curve") == 2
