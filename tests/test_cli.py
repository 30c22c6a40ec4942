"""The command line: a validated run and a scheduled publish."""

from __future__ import annotations

from tiermart.__main__ import main


def test_run_fails_on_drift_against_the_stored_history(sf001, spark, capsys):
    # The stored history's totals come from another data set, so drift fails.
    assert main(["run", "--root", sf001]) == 1
    assert "variance" in capsys.readouterr().err


def test_publish_refuses_a_mart_with_a_repeated_key(odd, spark, tmp_path, capsys):
    code = main(["publish", "--root", odd, "--store", str(tmp_path / "store"), "--when", "2026-01-01T00:00"])
    assert code == 1
    assert "no_duplicates" in capsys.readouterr().err
