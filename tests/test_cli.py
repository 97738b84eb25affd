"""The command line runs the jobs on a folder of tables and prints their results."""

from __future__ import annotations

from stancegrid.__main__ import main
from tests.conftest import sf_dir


def test_reports_and_quality_commands(spark, capsys):
    main(["reports", sf_dir("sf0.001")])
    out = capsys.readouterr().out
    assert "Positive" in out and "Negative" in out
    main(["quality", sf_dir("odd")])
    out = capsys.readouterr().out
    assert "problem" in out and "comments" in out
