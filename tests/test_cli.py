"""The command-line entry lists every job and runs one."""

from __future__ import annotations

from aluguel.__main__ import _job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    listed = {line.split()[0] for line in out.splitlines() if line}
    assert listed == set(_job_names()) and {"extract_listings", "daily_run"} <= listed


def test_runs_a_job(spark, data_dir, tmp_path, capsys):
    assert main(["valid_listings", "--tables", f"{data_dir}/sf0.001", "--out", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
