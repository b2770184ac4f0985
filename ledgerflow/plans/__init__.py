"""Query-level jobs: each function takes a SparkSession and the folder holding
the landed topic tables and returns the job's result DataFrame.

Some queries also come with reference SQL (DuckDB dialect, over views named
after the topic tables) in a ``.sql`` file beside this module, used by the
tests as an independent statement of the result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
