"""Discover plans by name and load the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{package.name}.queries")
        for package in pkgutil.iter_modules([str(_PLANS_DIR)])
        if package.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(plan: Plan) -> str | None:
    """Return a plan's DuckDB query, or None for an estimate or model with no SQL equivalent."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return _read_sql_with_dependencies(path) if path.exists() else None


def _read_sql_with_dependencies(path: Path) -> str:
    """Read a SQL file and prepend the dependencies in its "-- uses:" header as CTEs.

    Dependencies are resolved from the file's directory first, then from `shared/`.
    """
    sql = path.read_text()
    uses_match = _USES_PATTERN.match(sql)
    if uses_match is None:
        return sql
    ctes = []
    for name in uses_match[1].split(", "):
        sibling_path = path.with_stem(name)
        dependency_path = (
            sibling_path
            if sibling_path.exists()
            else _PLANS_DIR / "shared" / sibling_path.name
        )
        ctes.append(f"{name} AS (\n{_read_sql_with_dependencies(dependency_path)})")
    query = sql[uses_match.end() :]
    if query.startswith("WITH "):
        return "WITH " + ",\n".join([*ctes, query.removeprefix("WITH ")])
    return "WITH " + ",\n".join(ctes) + f"\n{query}"
