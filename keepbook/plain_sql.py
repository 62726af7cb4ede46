"""Reference DuckDB SQL queries that the tests compare job results against.

The statements live in the ``sql`` directories next to the jobs and assume default parameters. They
favor obvious correctness over performance. A first line of the form ``-- uses: a, b`` declares the
other statements that a query reads as tables.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_statements())


def statement(name: str) -> str:
    """Return the named statement as a self-contained query over the source tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(sql: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", sql)
    direct_deps = header[1].split(", ") if header else []
    ordered = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
    return list(dict.fromkeys(ordered))
