"""Load the reference SQL statements (DuckDB dialect) that define each query's expected result.

Each statement is a file in the ``sql`` folder of its query's package. A ``-- uses: a, b`` line declares
the other statements it depends on.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def load_sql(name: str) -> str:
    """Return the named statement with its dependencies prepended as common table expressions."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            _collect_dependencies(dependency.strip(), statements)
    statements[name] = sql
