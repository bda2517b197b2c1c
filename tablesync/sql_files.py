"""Reference queries in DuckDB SQL, which the tests use to verify job output.

Each statement is named after its job and stored in the adjacent `sql` directory. A statement can
declare dependencies on others with a `-- uses: first, second` line.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("tablesync.plans", "tablesync.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    entries = (
        entry for package in _PACKAGES for entry in (files(package) / "sql").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def statement_names() -> list[str]:
    """List the names of all job statements and shared statements."""
    return sorted(_load_statements())


def get_statement(name: str) -> str:
    """Return the named statement with its dependencies included, so it requires only the input tables."""
    return prepend_ctes(_load_statements()[name])


def prepend_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as common table expressions."""
    statements, dependencies = _load_statements(), {}

    def collect_dependencies(query: str) -> None:
        for line in _USES_PATTERN.findall(query):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(statements[name])
                    dependencies[name] = statements[name]

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
