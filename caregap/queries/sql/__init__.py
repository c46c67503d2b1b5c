"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favor simplicity over scalability, so that they serve as an independent check on
the Spark code. Each file contains one ``SELECT``; a first line ``-- uses: a, b`` declares the other
files that it reads as tables.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)


def exists(name: str) -> bool:
    """Return whether the named statement exists. Approximate and open-ended queries have none."""
    return (_SQL_FILES / f"{name}.sql").is_file()


def read_statement(name: str) -> str:
    """Return the SQL text of the named statement."""
    return (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    uses_match = re.match(r"-- uses: (.*)", read_statement(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            step for dep in direct_deps for step in [*resolve_dependencies(dep), dep]
        )
    )


def build_standalone_query(name: str) -> str:
    """Build a single query over the input tables, with the statement's dependencies as CTEs."""
    steps = [*resolve_dependencies(name), name]
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{read_statement(step)})" for step in steps
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
