"""Transactional execution of SQL scripts against the warehouse.

Spark runs every query. This module only parses the start of each statement to find its write
target, and defers the commit until all statements have succeeded.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quotemill.errors import DataError, ScriptError
from quotemill.operators.constraints import enforce_constraints
from quotemill.plans.catalog import (
    JOB_TABLES,
    STRING_LITERAL_PATTERN,
    Catalog,
    get_unqualified_name,
    register_indicator_temp_views,
)
from quotemill.scaling.joins import filter_to_matching_dates
from quotemill.storage.scratch import checkpoint
from quotemill.storage.warehouse import LAYERS, STOCK_PRICES, TICKER_SUMMARY, Warehouse

_SQL_TOKEN_RE = re.compile(
    rf"({STRING_LITERAL_PATTERN}|`[^`]*`)|--[^\n]*|/\*(?!\+).*?\*/|(;)", re.DOTALL
)
_WRITE_STATEMENT_RE = re.compile(
    r"""(?P<verb> CREATE (?P<replace>\s+OR\s+REPLACE)? (?P<temporary>\s+TEMP(?:ORARY)?)?
               | DROP | INSERT )
        \s+ (?P<kind> TABLE | VIEW | SCHEMA | INTO (?:\s+TABLE)? )
        \s+ (?P<optional> IF \s+ (?:NOT\s+)? EXISTS \s+ )?
        (?P<name> \w+ (?:\.\w+)? ) \s* (?P<is_query> AS\b )? (?P<rest> .* )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_COLUMN_LIST_RE = re.compile(r"(\(\s*\w+(\s*,\s*\w+)*\s*\))?")


def run_script_file(warehouse: Warehouse, path: Path) -> DataFrame | None:
    """Run the SQL script at ``path``; see :func:`run_script`."""
    return run_script(warehouse, path.read_text(encoding="utf-8"))


def run_script(warehouse: Warehouse, script: str) -> DataFrame | None:
    """Run semicolon-separated statements and return the result of the last query, if any.

    Besides queries, a script may ``CREATE`` and ``DROP`` views and tables and ``INSERT INTO``
    tables. The default layer is ``analytics``. Writes to job-managed tables are limited to
    rebuilding the ticker summary and inserting new bars into the core prices, both subject to key
    constraints. Statements see the script's earlier changes but are isolated from concurrent loads.

    Raises:
        ScriptError: A statement failed or was rejected. The warehouse is unchanged.
    """
    transaction = _ScriptTransaction(warehouse)
    result = None
    for number, statement in enumerate(_split_statements(script), start=1):
        with transaction.discarded_on_failure(f"statement {number} failed"):
            if write_match := _WRITE_STATEMENT_RE.fullmatch(statement):
                transaction.apply(write_match)
            else:
                # Evaluate eagerly so that a query that fails at runtime also aborts the script.
                result = checkpoint(transaction.catalog.query(statement))
    with transaction.discarded_on_failure("the script would break a view"):
        transaction.close()
    transaction.publish()
    return result


def _split_statements(script: str) -> list[str]:
    delimited = _SQL_TOKEN_RE.sub(lambda m: m[1] or ("\0" if m[2] else " "), script)
    return [
        statement.strip() for statement in delimited.split("\0") if statement.strip()
    ]


class _ScriptTransaction:
    """A script's uncommitted changes, visible only to its own statements."""

    def __init__(self, warehouse: Warehouse):
        self.catalog = Catalog(warehouse)
        self.catalog.read(STOCK_PRICES.name)
        self._entries_before = dict(self.catalog.entries)
        self._folder = f"tables-{uuid.uuid4().hex}"
        self._temporary: set[str] = set()
        self._new_bars: DataFrame | None = None
        self._summary_changed = self._summary_dropped = False

    def apply(self, write_match: re.Match) -> None:
        verb, kind, name = (
            write_match[group].lower().split()[0] for group in ("verb", "kind", "name")
        )
        if kind == "schema":
            if verb != "create" or name not in LAYERS:
                raise ScriptError(f"the layers are fixed: {', '.join(LAYERS)}")
            return
        name = self._full_name(name)
        exists = self._exists(name)
        if (
            verb == "create"
            and exists
            and not write_match["replace"]
            or verb != "create"
            and not exists
        ):
            if not write_match["optional"]:
                raise ScriptError(
                    f"{name} {'exists already' if exists else 'does not exist'}"
                )
        elif exists and (kind == "view") != (
            "view" in self.catalog.entries.get(name, {})
        ):
            raise ScriptError(f"{name} is no {'view' if kind == 'view' else 'table'}")
        elif verb == "insert":
            self._insert(name, write_match["rest"])
        elif name in JOB_TABLES and (name != TICKER_SUMMARY.name or kind != "table"):
            raise ScriptError(f"{name} belongs to the loading and streaming jobs")
        elif verb == "drop":
            self._drop(name)
        elif write_match["temporary"] and (
            name in JOB_TABLES or name in self._entries_before
        ):
            raise ScriptError(f"a temporary {kind} cannot take the name of {name}")
        else:
            self._create(name, kind, write_match)

    def close(self) -> None:
        """Drop temporary tables and views, and check that every remaining view still resolves."""
        for name in self._temporary:
            self.catalog.entries.pop(name, None)
        for name, entry in self.catalog.entries.items():
            if entry.get("view"):
                self.catalog.read(name)

    def publish(self) -> None:
        catalog = self.catalog
        warehouse = self.catalog.warehouse
        if catalog.entries != self._entries_before:
            catalog.publish()
        if self._summary_changed:
            warehouse.table(TICKER_SUMMARY).replace(catalog.read(TICKER_SUMMARY.name))
        if self._new_bars is not None:
            warehouse.table(STOCK_PRICES).upsert(self._new_bars)
            register_indicator_temp_views(Catalog(warehouse))

    @contextmanager
    def discarded_on_failure(self, message: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self.catalog.home.remove(self._folder)
            if isinstance(error, DataError | FileNotFoundError | PySparkException):
                raise ScriptError(f"{message}: {error}") from error
            raise

    def _full_name(self, name: str) -> str:
        full_names = {
            get_unqualified_name(full_name): full_name
            for full_name in (*JOB_TABLES, *self.catalog.entries)
        }
        name = name if "." in name else full_names.get(name, f"analytics.{name}")
        if (
            name.partition(".")[0] not in LAYERS
            or full_names.get(get_unqualified_name(name), name) != name
        ):
            raise ScriptError(f"{name} is in no layer, or another layer has that name")
        return name

    def _exists(self, name: str) -> bool:
        if name == TICKER_SUMMARY.name and self._summary_changed:
            return not self._summary_dropped
        if name in JOB_TABLES:
            return self.catalog.warehouse.table(JOB_TABLES[name]).exists()
        return name in self.catalog.entries

    def _create(self, name: str, kind: str, write_match: re.Match) -> None:
        body = write_match["rest"].strip()
        if write_match["is_query"]:
            df = self.catalog.query(body, (name,) if kind == "view" else ())
        elif kind == "table" and body.startswith("(") and body.endswith(")"):
            df = self.catalog.warehouse.spark.createDataFrame([], body[1:-1])
        else:
            raise ScriptError(f"expected AS and a query after {name}")
        if kind == "view":
            self.catalog.entries[name] = {"view": body}
        else:
            self._set_table(name, df)
        (self._temporary.add if write_match["temporary"] else self._temporary.discard)(
            name
        )

    def _drop(self, name: str) -> None:
        """Drop a table or view. The ticker summary is only truncated, as readers depend on it."""
        if name == TICKER_SUMMARY.name:
            self._set_table(name, self.catalog.read(name).limit(0))
            self._summary_dropped = True
        else:
            del self.catalog.entries[name]

    def _insert(self, name: str, body: str) -> None:
        existing_df = self.catalog.read(name)
        columns_match = _COLUMN_LIST_RE.match(body)
        columns = existing_df.select(
            *re.findall(r"\w+", columns_match[0]) or ["*"]
        ).columns
        null_defaults = dict.fromkeys(existing_df.drop(*columns).columns, lit(None))
        new_df = self.catalog.query(body[columns_match.end() :]).toDF(*columns)
        new_df = _cast_to_schema(new_df.withColumns(null_defaults), existing_df.schema)
        if name == STOCK_PRICES.name:
            new_df = checkpoint(new_df)
            affected_df = filter_to_matching_dates(existing_df, new_df).unionByName(
                new_df
            )
            enforce_constraints(
                affected_df, name, STOCK_PRICES.key, STOCK_PRICES.required
            )
            self._new_bars = (
                new_df if self._new_bars is None else self._new_bars.union(new_df)
            )
            self.catalog.contents[name] = existing_df.union(new_df)
        elif name in JOB_TABLES and name != TICKER_SUMMARY.name:
            raise ScriptError(f"{name} belongs to the loading and streaming jobs")
        else:
            self._set_table(name, existing_df.union(new_df))

    def _set_table(self, name: str, df: DataFrame) -> None:
        if name == TICKER_SUMMARY.name:
            df = checkpoint(
                _cast_to_schema(df, StructType.fromDDL(TICKER_SUMMARY.schema))
            )
            enforce_constraints(df, name, TICKER_SUMMARY.key)
            self.catalog.contents[name] = df
            self._summary_changed, self._summary_dropped = True, False
        else:
            folder = f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"
            df.write.parquet(f"{self.catalog.home.path}/{folder}")
            self.catalog.entries[name] = {"table": folder}


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(f"`{field.name}`").cast(field.dataType) for field in schema))
