"""Reference SQL (DuckDB dialect) stating what each DTR job returns.

Each file is a self-contained statement over the landed tables or over the
common views ``raw`` (cleaned rows) and ``summary`` (daily summary); the
tests run them through DuckDB and compare the Spark jobs with the result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_VIEWS = ("clean_raw_logs", "attendance_summary")


def statement(name: str) -> str:
    """The SQL of ``name`` with the ``raw`` and ``summary`` views it may use inlined."""
    body = (_HERE / f"{name}.sql").read_text()
    raw = (_HERE / "clean_raw_logs.sql").read_text()
    if name == "clean_raw_logs":
        return body
    summary = (_HERE / "attendance_summary.sql").read_text()
    views = f"WITH raw AS (\n{raw}\n)"
    if name != "attendance_summary":
        views += f", summary AS (\n{summary}\n)"
    return f"{views}\nSELECT * FROM (\n{body}\n)"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
