"""Simple, unoptimised reference implementations of the jobs in DuckDB SQL. Tests compare job results against them.

Each file is one ``SELECT`` over the input tables. A ``-- uses:`` line lists the other files that it
reads as tables. An alias such as ``wet_edges AS priced_edges`` substitutes one file for another, so
a single routing query can be reused for every cost and scenario.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query(job: str) -> str:
    """Return the job's reference query with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(name: str) -> str:
        sql = next(_SQL_DIR.glob(f"**/{name}.sql")).read_text()
        for dependency in ",".join(
            re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
        ).split(","):
            source, _, alias = dependency.strip().partition(" AS ")
            if source and (alias or source) not in ctes:
                ctes[alias or source] = load_with_dependencies(source)
        return sql

    ctes["result"] = load_with_dependencies(job)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"
