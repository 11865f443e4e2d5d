"""Jobs: each reads the tables it needs from a data folder and returns a DataFrame.

Some jobs have a reference SQL file beside them (`<job>.sql`) stating the
same result over the parquet tables in plain SQL; the tests run it in
DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None when the job has none."""
    f = resources.files(__package__) / f"{name}.sql"
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
