"""Catalog that resolves warehouse tables and views by name.

Views are stored as definitions and evaluated on each read, so they reflect the latest load in every
session.
"""

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from quotemill.errors import ScriptError
from quotemill.operators import indicators
from quotemill.storage.files import Folder
from quotemill.storage.warehouse import (
    KEYED_TABLES,
    STAGED_PRICES,
    STOCK_PRICES,
    TICKER_SUMMARY,
    Warehouse,
)

INDICATOR_VIEWS = {
    "analytics.daily_returns": indicators.daily_returns,
    "analytics.moving_averages": indicators.moving_averages,
    "analytics.volatility": indicators.rolling_volatility,
}
JOB_TABLES = {
    spec.name: spec for spec in (*KEYED_TABLES, STAGED_PRICES, TICKER_SUMMARY)
}
STRING_LITERAL_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_QUALIFIED_NAME_RE = re.compile(rf"{STRING_LITERAL_PATTERN}|\b(\w+)\.(\w+)", re.DOTALL)


class Catalog:
    """Registry of a warehouse's tables and views. Each instance snapshots a table on first read.

    Attributes:
        entries: Maps each view to ``{"view": query}`` and each script-created table to
            ``{"table": folder}``. The built-in ``INDICATOR_VIEWS`` need no query.
        contents: This instance's snapshots of the job-managed tables, by name.
    """

    def __init__(
        self, warehouse: Warehouse, contents: Mapping[str, DataFrame] | None = None
    ):
        self.warehouse = warehouse
        self.home = Folder(warehouse.spark, warehouse.path_of("catalog"))
        self.contents = dict(contents or {})
        versions = [name for name in self.home.names() if name.endswith(".json")]
        self._version = int(versions[-1].removesuffix(".json")) if versions else 0
        self.entries = json.loads(self.home.read_text(versions[-1])) if versions else {}

    def read(self, name: str, parent_views: tuple[str, ...] = ()) -> DataFrame:
        """Read the table or view ``layer.name``; ``parent_views`` are the views being resolved."""
        if name in JOB_TABLES:
            if name not in self.contents:
                self.contents[name] = self.warehouse.table(JOB_TABLES[name]).read()
            return self.contents[name]
        match self.entries.get(name):
            case {"table": folder}:
                return self.warehouse.spark.read.parquet(f"{self.home.path}/{folder}")
            case {"view": None}:
                return INDICATOR_VIEWS[name](self.read(STOCK_PRICES.name))
            case {"view": view_sql}:
                return self.query(view_sql, (*parent_views, name))
        raise ScriptError(f"there is no table or view {name}")

    def query(self, text: str, parent_views: tuple[str, ...] = ()) -> DataFrame:
        """Run a read-only query that references tables and views by qualified or unqualified name.

        Referenced tables and views are passed to Spark as CTEs. The SQL is wrapped in parentheses,
        where only a query is valid syntax, which prevents writes.
        """
        names = {
            get_unqualified_name(name): name
            for name in (*JOB_TABLES, *self.entries)
            if name not in parent_views
        }
        text = _QUALIFIED_NAME_RE.sub(
            lambda m: m[2] if m[0].lower() in names.values() else m[0], text
        )
        referenced = names.keys() & set(
            re.findall(r"\w+", re.sub(STRING_LITERAL_PATTERN, "", text).lower())
        )
        sources = {
            alias: self.read(names[alias], parent_views) for alias in sorted(referenced)
        }
        ctes = ", ".join(
            f"{alias} AS (SELECT * FROM {{{alias}_rows}})" for alias in sources
        )
        if not sources:
            return self.warehouse.spark.sql(f"(\n{text}\n)")
        escaped = text.replace("{", "{{").replace("}", "}}")
        sql_kwargs = {f"{alias}_rows": df for alias, df in sources.items()}
        return self.warehouse.spark.sql(f"WITH {ctes} (\n{escaped}\n)", **sql_kwargs)

    def publish(self) -> None:
        """Atomically commit ``entries`` as a new catalog version.

        Raises:
            FileExistsError: Another job has committed since this instance read the catalog.
        """
        self.home.publish_text(
            f"{self._version + 1:012d}.json", json.dumps(self.entries)
        )
        self._version += 1


def read_table_or_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current contents of the table or view ``layer.name``."""
    return Catalog(warehouse).read(name)


def define_indicator_views(warehouse: Warehouse) -> None:
    """Create the three indicator views, or restore their default definitions."""
    catalog = Catalog(warehouse)
    defaults = dict.fromkeys(INDICATOR_VIEWS, {"view": None})
    if catalog.entries | defaults != catalog.entries:
        catalog.entries |= defaults
        catalog.publish()


def register_indicator_temp_views(catalog: Catalog) -> None:
    """Register the catalog's built-in indicator views as temp views with unqualified names.

    Temp views are snapshots, so call this again after any change to the core prices.
    """
    for name in INDICATOR_VIEWS:
        if catalog.entries.get(name) == {"view": None}:
            catalog.read(name).createOrReplaceTempView(get_unqualified_name(name))


def get_unqualified_name(name: str) -> str:
    """Return a table or view name without its layer prefix."""
    return name.rpartition(".")[2]
