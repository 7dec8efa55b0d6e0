"""Read long-format price history from landing folders of CSV (with header) or JSON Lines files."""

import csv
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    add_months,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    json_object_keys,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from quotemill.errors import EmptyInputError, MissingColumnError
from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.functions.text import parse_date, parse_double
from quotemill.scaling.joins import join_lookup
from quotemill.scaling.ranking import with_position
from quotemill.schemas import BAR_FIELDS, PRICE_DOWNLOADS, PROVIDER_FIELDS

FILE_FORMATS = ("csv", "json")
REQUIRED_COLUMNS = ("ticker", "price_date", "close", "volume")
_CSV_HEADER_MAPPING = {"Ticker": "ticker", "Date": "price_date", **PROVIDER_FIELDS}
_FILE_PATH_COLUMN = "_metadata.file_path"
# Values may contain quotes and line breaks, and whitespace in a ticker is significant.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_price_files(
    spark: SparkSession, folder: str, file_format: str, run_date: date | None = None
) -> DataFrame:
    """Read a landing folder as raw price downloads; missing optional columns are null.

    Args:
        run_date: If set, fill null ``run_date`` values with this date and null ``row_id`` values
            with increasing IDs, since provider files have neither. IDs are ordered by file
            modification time, then path, then row position.

    Raises:
        EmptyInputError: The folder contains no rows.
        MissingColumnError: The ticker, date, close or volume column is missing.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    declared = StructType.fromDDL(PRICE_DOWNLOADS)
    read_fn = _read_csv if file_format == "csv" else _read_json
    if _read_non_blank_lines(spark, folder).isEmpty():
        raise EmptyInputError(f"{folder} holds no price rows")
    df, missing_columns = read_fn(spark, folder, declared)
    if missing_columns:
        raise MissingColumnError(
            f"{folder} lacks the columns {', '.join(missing_columns)}"
        )
    if not df.head(1):
        raise EmptyInputError(f"{folder} holds no price rows")
    if run_date:
        df = with_position(df, "arrival").withColumns(
            {
                "run_date": coalesce("run_date", lit(run_date)),
                "row_id": coalesce("row_id", "position"),
            }
        )
    return df.select(*declared.names)


def filter_by_tickers(raw_df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Keep the raw rows whose ticker exactly matches one in ``tickers_df``."""
    return join_lookup(
        raw_df, tickers_df.select("ticker").distinct(), ["ticker"], "semi"
    )


def filter_recent_months(raw_df: DataFrame, as_of: date, months: int) -> DataFrame:
    """Drop raw rows older than ``months`` months; unparseable dates are kept for later cleaning."""
    too_old = parse_date("price_date") < add_months(lit(as_of), -months)
    return raw_df.filter(~too_old.eqNullSafe(True))


def get_recent_prices(
    raw_df: DataFrame, tickers_df: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Return typed prices for the tickers in ``tickers_df`` over the last ``months`` months."""
    filtered_df = filter_by_tickers(
        filter_recent_months(raw_df, as_of, months), tickers_df
    )
    parsed_df = with_columns_no_pushdown(
        filtered_df, trade_date=parse_date("price_date")
    )
    return parsed_df.filter("trade_date IS NOT NULL").select(
        "row_id",
        "run_date",
        "ticker",
        "trade_date",
        *(parse_double(name).alias(name) for name in BAR_FIELDS),
    )


def _read_csv(
    spark: SparkSession, folder: str, declared: StructType
) -> tuple[DataFrame, list[str]]:
    """Read CSV files and return their rows and any missing required columns.

    Columns are matched by canonical or provider header name, so layouts may differ between files.
    """
    types = {column.name: column.dataType for column in declared}
    dfs, missing = [], set()
    for header, multi_line, paths in _detect_csv_layouts(spark, folder):
        names = [
            _CSV_HEADER_MAPPING.get(raw_name, raw_name)
            for raw_name in next(csv.reader([header]))
        ]
        missing |= set(REQUIRED_COLUMNS) - set(names)
        positional_fields = [
            StructField(f"c{i}", types.get(name, StringType()))
            for i, name in enumerate(names)
        ]
        reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
        df = reader.csv(folder, StructType(positional_fields)).filter(
            col(_FILE_PATH_COLUMN).isin(paths)
        )
        source_columns = {name: col(f"c{names.index(name)}") for name in names}
        columns = (
            lit(source_columns.get(name)).cast(dtype).alias(name)
            for name, dtype in types.items()
        )
        dfs.append(df.select(*columns, _arrival_sort_key()))
    return reduce(DataFrame.union, dfs), [
        name for name in REQUIRED_COLUMNS if name in missing
    ]


def _detect_csv_layouts(spark: SparkSession, folder: str) -> list[Row]:
    """Group the files by header and by whether they contain multiline quoted values.

    Only multiline files are unsplittable and must be read by a single task each. Collecting the
    paths is safe because the result is bounded by Spark's own file listing.
    """
    has_open_quote = regexp_count("value", lit('"')) % 2 == 1
    return (
        _read_non_blank_lines(spark, folder)
        .filter(has_open_quote | (col("_metadata.file_block_start") == 0))
        .select(_FILE_PATH_COLUMN, "value", _arrival_sort_key())
        .groupBy("file_path")
        .agg(
            min_by("value", "arrival").alias("header"),
            bool_or(has_open_quote).alias("whole"),
        )
        .groupBy("header", "whole")
        .agg(collect_list("file_path"))
        .collect()
    )


def _read_json(
    spark: SparkSession, folder: str, declared: StructType
) -> tuple[DataFrame, list[str]]:
    """Read JSON Lines files and return their rows and any missing required columns.

    A column is present if any line has its key. Each scan stops at the first matching line.
    """
    keys_df = spark.read.text(folder).select(json_object_keys("value").alias("keys"))
    missing = list(REQUIRED_COLUMNS)
    while missing and (
        row := keys_df.filter(arrays_overlap("keys", lit(missing))).first()
    ):
        missing = [name for name in missing if name not in row["keys"]]
    return (
        spark.read.json(folder, schema=declared).select("*", _arrival_sort_key()),
        missing,
    )


def _read_non_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).filter("trim(value) <> ''")


def _arrival_sort_key() -> Column:
    """Build a sort key from file modification time, path and row position.

    ``monotonically_increasing_id`` alone is not enough because Spark reads the largest file first.
    """
    file_columns = (
        f"_metadata.file_{name}"
        for name in ("modification_time", "path", "block_start")
    )
    return struct(*file_columns, monotonically_increasing_id().alias("place")).alias(
        "arrival"
    )
