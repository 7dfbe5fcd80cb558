"""Reference DuckDB SQL queries that reproduce plan results from the tables in a data directory.

Each query is a .sql file named after its plan and stored in the plan's package. The queries favour clear correctness
over performance. `$name` is a placeholder for the query in shared/name.sql.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from skyledger.plans.catalog import Plan

_SHARED_QUERY_PATTERN = re.compile(r"\$([a-z_]+)")


def has_statement(plan: Plan) -> bool:
    """Return whether the plan has a reference query. Plans using approximations, models or arbitrary ids do not."""
    return _get_sql_file(plan).is_file()


def load_statement(plan: Plan) -> str:
    """Load a plan's reference query with shared queries expanded."""
    return expand_shared_queries(_get_sql_file(plan).read_text(encoding="utf-8"))


def expand_shared_queries(sql: str) -> str:
    """Recursively replace `$name` placeholders with the corresponding shared queries."""

    def expand_placeholder(match: re.Match[str]) -> str:
        query = (
            files(__package__)
            .joinpath("shared", f"{match[1]}.sql")
            .read_text(encoding="utf-8")
        )
        return f"(\n{expand_shared_queries(query)})"

    return _SHARED_QUERY_PATTERN.sub(expand_placeholder, sql)


def _get_sql_file(plan: Plan) -> Traversable:
    return files(plan.__module__).joinpath(f"{plan.__name__}.sql")
