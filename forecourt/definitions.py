"""Reference SQL definitions of each job's expected output.

The queries use DuckDB's dialect and favor clarity over performance. Each lives in the `sql`
directory next to its job, and the tests compare every job's output with its reference query.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, both job queries and shared fragments."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def render_sql_definition(name: str, *arguments: str) -> str:
    """Render `<name>.sql`, substituting arguments for `$1`, `$2`, etc. and expanding includes."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument)
    return expand_includes(sql)


def expand_includes(sql: str) -> str:
    """Replace each `${name arguments}` with the rendered definition, wrapped in parentheses."""
    return re.sub(
        r"\$\{(.+?)\}",
        lambda match: f"(\n{render_sql_definition(*match[1].split())})",
        sql,
    )
