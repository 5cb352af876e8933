"""The command line lists queries and runs one over a table folder."""

from __future__ import annotations

import os

from fhirlake.__main__ import _query_names, main


def test_lists_queries(capsys):
    main(["queries"])
    names = capsys.readouterr().out.split()
    assert "condition_prevalence" in names and "dq_report" in names
    assert names == _query_names()


def test_runs_one_query(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["query", "emergency_rate_by_year", "--tables", folder, "--show", "3"])
    out = capsys.readouterr().out
    assert "ed_rate_pct" in out and "only showing top 3 rows" in out
