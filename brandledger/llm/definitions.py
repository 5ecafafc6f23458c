"""DuckDB SQL definitions of the corpus reports, limited to the columns expressible in SQL."""

from __future__ import annotations

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the SQL statement `name`, which queries views named after the corpus tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
