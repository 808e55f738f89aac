"""Reference implementations of the reports in plain DuckDB SQL over the raw tables.

The queries favor clarity over performance, and the tests validate the Spark plans against
them. A file declares its dependencies with a `-- uses: a, b` line.

Model training cannot be expressed in SQL, so the queries in `on_models` instead read the cleaned
tables, segments and forecasts from an output folder.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent
MODEL_SQL_DIR = FOLDER / "on_models"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(path: Path) -> str:
    """Load a SQL file as a single statement, with its dependencies inlined as CTEs."""
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql`, keyed by name in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            body = (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
