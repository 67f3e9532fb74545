"""Reference implementations of the queries in DuckDB SQL, over views named after the landed tables.

The SQL favours readability over speed and shares no techniques with the Spark jobs, so it
serves as an independent check of their results. Files declare dependencies in header comments:

* ``-- uses: a, b`` exposes the results of ``a.sql`` and ``b.sql`` as CTEs with those names.
* ``-- replaces: table = c`` overrides a landed table with the result of ``c.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_specifications() -> list[str]:
    """Return the sorted names of the available SQL specifications."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_specification(name: str) -> str:
    """Return self-contained SQL for ``name``, with its dependencies inlined as CTEs."""
    dependencies = _with_dependencies(name)
    sql = dependencies.pop(name)
    overrides = dict(re.findall(r"^-- replaces: (\w+) = (\w+)$", sql, re.MULTILINE))
    ctes = {source: load_specification(source) for source in overrides.values()}
    ctes |= {table: f"SELECT * FROM {source}" for table, source in overrides.items()}
    ctes |= dependencies
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{table} AS (\n{body}\n)" for table, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql}\n)"


def _with_dependencies(name: str) -> dict[str, str]:
    """Map ``name`` and its transitive ``uses`` dependencies to their SQL, dependencies first."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    statements: dict[str, str] = {}
    for dependency_names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependency_names.split(", "):
            statements |= _with_dependencies(dependency)
    return statements | {name: sql}
