"""Reference SQL definitions of each job's output, in the DuckDB dialect.

The definitions live in the `sql` directory of each job package and favour clarity over
performance. Tests compare the Spark jobs' output against them. A directive such as
`-- uses: attribute_sales` includes other definitions as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

PACKAGES = ("brandledger.plans", "brandledger.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_sql_definitions() -> dict[str, str]:
    """Return all definitions by name, each as one query over views named after the raw tables."""
    sql_by_name = {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in PACKAGES
        for sql_file in files(package).joinpath("sql").iterdir()
    }

    def build_query(name: str) -> str:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        if not deps:
            return sql_by_name[name]
        ctes = ",\n".join(f"{dep} AS (\n{build_query(dep)})" for dep in deps)
        return f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})\n"

    return {name: build_query(name) for name in sorted(sql_by_name)}
