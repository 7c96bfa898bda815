"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per query. They are written for
clarity rather than scale, and the tests compare the Spark queries against them. A file declares
its dependencies in a ``-- uses:`` line. A ``{{name}}`` placeholder expands to a complete
statement, which lets a file reuse it with other inputs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        upstream for dep in direct_deps for upstream in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def has_sql(name: str) -> bool:
    """Return whether the named query has a SQL definition."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query over the input table views."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _PLACEHOLDER_PATTERN.sub(lambda match: build_sql(match[1]), statement)
