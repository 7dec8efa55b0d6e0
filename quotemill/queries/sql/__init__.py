"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour readability over performance. They read each data set from a view of the same
name, and the tests validate the Spark queries against them.
"""

import re
from importlib.resources import files

_INCLUDE_RE = re.compile(r"\{\{(\w+)\}\}")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_sql_definition(name: str) -> str:
    """Return a query's SQL, expanding each ``{{part}}`` include from ``shared/part.sql``."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_RE.sub(
        lambda match: f"\n{load_sql_definition(f'shared/{match[1]}')}", template
    )
