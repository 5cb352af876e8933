"""Reference SQL for the exact queries, one ``<query>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, tables as views under their
own names) what the DataFrame operator of the same name returns.  The tests
run both and compare.  Shares and means use the same exact half-up integer
rounding as ``fhirlake.functions``.
"""

from __future__ import annotations

from importlib import resources


SAME_RESULT = {"quality_report_run": "dq_report"}
"""Jobs that return what another query returns, and share its SQL."""


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    name = SAME_RESULT.get(name, name)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    files = {p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return sorted(files | SAME_RESULT.keys())
