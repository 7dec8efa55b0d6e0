"""Wide-format provider files: one line per date, one column per ticker and field.

Line 1 gives each column's ticker and line 2 its field. Columns differ between files, so each
file's layout is inferred from its own header. Each file is one DataFrame row (``file_id``,
``requested``, ``body``) and is unpivoted within its partition, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    replace,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    unix_millis,
    when,
    zip_with,
)

from quotemill.functions.columns import with_columns_no_pushdown
from quotemill.functions.text import ticker_list
from quotemill.functions.times import ms_to_timestamp
from quotemill.scaling.ranking import with_position
from quotemill.schemas import PROVIDER_FIELDS


def read_wide_files(spark: SparkSession, folder: str, tickers: str) -> DataFrame:
    """Read a folder of files that were fetched for a ticker list.

    File IDs increase from oldest to newest. They are offset by modification time so that files
    from different days do not share IDs and overwrite each other's quarantine records.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    ranked_df = with_position(
        files_df.select("path", "modificationTime"), "modificationTime", "path"
    )
    return files_df.join(ranked_df.select("path", "position"), "path").select(
        (unix_micros("modificationTime") + col("position")).alias("file_id"),
        ms_to_timestamp(unix_millis("modificationTime")).alias("fetched_at"),
        lit(tickers).alias("requested"),
        col("content").cast("string").alias("body"),
    )


def flatten_files(files_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row of raw strings per data line and requested ticker; empty cells are null.

    ``extra_columns`` lists additional columns of ``files_df`` to pass through to the output.
    """

    def locate_ticker_columns(ticker: Column) -> Column:
        positions = [
            array_position("headings", concat(ticker, lit(f",{header}"))).alias(name)
            for header, name in PROVIDER_FIELDS.items()
        ]
        return struct(ticker.alias("ticker"), *positions)

    headers = zip_with(
        "delivered", "fields", lambda ticker, field: concat(ticker, lit(","), field)
    )
    layout = transform(array_intersect("wanted", "delivered"), locate_ticker_columns)
    headers_df = with_columns_no_pushdown(_with_header(files_df), headings=headers)
    lines_df = (
        with_columns_no_pushdown(headers_df, layout=layout)
        .select(
            "file_id",
            *extra_columns,
            "layout",
            posexplode(_split_lines("body")).alias("index", "line"),
        )
        .filter("index >= 2 AND line <> ''")
    )
    # Header positions are 1-based and skip the first cell, so they equal the 0-based cell indexes.
    cell_indexes = {"price_date": "0"} | {
        name: f"int(nullif(place.{name}, 0))" for name in PROVIDER_FIELDS.values()
    }
    return (
        with_columns_no_pushdown(lines_df, cells=split("line", ","))
        .select(
            "file_id",
            *extra_columns,
            "index",
            "cells",
            explode("layout").alias("place"),
        )
        .selectExpr(
            "file_id",
            "index + 1 AS line_no",
            "place.ticker",
            *(
                f"nullif(get(cells, {index}), '') AS {name}"
                for name, index in cell_indexes.items()
            ),
            *extra_columns,
        )
    )


def find_missing_tickers(
    files_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the requested tickers missing from each file's header, flagging files missing all."""
    return _with_header(files_df).select(
        "file_id",
        explode(array_except("wanted", "delivered")).alias("ticker"),
        (~arrays_overlap("wanted", "delivered")).alias("nothing_delivered"),
        *extra_columns,
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each file's rejection reason, or null if the file is valid."""
    reason = (
        when(~arrays_overlap("wanted", "delivered"), "nothing_delivered")
        .when(~array_contains("fields", "Close"), "no_close_field")
        .when(~array_contains("fields", "Volume"), "no_volume_field")
    )
    return _with_header(files_df).select(*files_df.columns, reason.alias("reason"))


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add distinct requested tickers (``wanted``) and parsed headers (``delivered``, ``fields``)."""
    header_lines = _split_lines(substring_index("body", "\n", 3))

    def parse_header_line(line_index: int) -> Column:
        cells = split(coalesce(get(header_lines, line_index), lit("")), ",")
        return F.filter(cells, lambda _, index: index > 0)

    return with_columns_no_pushdown(
        files_df,
        wanted=array_distinct(ticker_list(coalesce("requested", lit("")))),
        delivered=parse_header_line(0),
        fields=parse_header_line(1),
    )


def _split_lines(text: Column | str) -> Column:
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")
