"""Change detection, version history and run reports for price loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from quotemill.functions.text import parse_date
from quotemill.operators.cleaning import validate_prices
from quotemill.scaling.joins import filter_to_matching_dates
from quotemill.schemas import BAR_FIELDS, BAR_KEY


def price_revisions(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or revised staged bars with their changes, ignoring bars without a date."""
    old_bars = stored.select(
        *BAR_KEY, *(col(name).alias(f"old_{name}") for name in BAR_FIELDS)
    )
    changed_fields = [
        when(~equal_null(name, f"old_{name}"), name) for name in BAR_FIELDS
    ]
    is_new = isnull("old_close")
    return (
        staged.filter("trade_date IS NOT NULL")
        .join(filter_to_matching_dates(old_bars, staged), list(BAR_KEY), "left")
        .filter(coalesce(*changed_fields).isNotNull())
        .select(
            *BAR_KEY,
            when(is_new, "inserted").otherwise("revised").alias("change_type"),
            when(~is_new, concat_ws(",", *changed_fields)).alias("changed_fields"),
            "old_close",
            col("close").alias("new_close"),
        )
    )


def extend_close_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge observed closes into an SCD Type 2 history, adding a version when a close changes.

    Both inputs have ``ticker``, ``trade_date``, ``close`` and ``valid_from``; a null ``valid_from``
    sorts before all runs. Reprocessing a run overwrites its previous values.
    """
    columns = [*BAR_KEY, "valid_from", "close"]
    combined = history.select(*columns, lit(False).alias("is_new")).unionByName(
        observations.select(*columns, lit(True).alias("is_new"))
    )
    # A bar has at most two rows per run.
    version_window = Window.partitionBy(*BAR_KEY).orderBy(
        asc_nulls_first("valid_from"), "is_new"
    )
    is_superseded = lead("is_new").over(version_window) & equal_null(
        "valid_from", lead("valid_from").over(version_window)
    )
    return (
        combined.withColumn("replaced", is_superseded)
        .filter("replaced IS NOT TRUE")
        .withColumn("close_before", lag("close").over(version_window))
        .filter("close IS DISTINCT FROM close_before")
        .select(
            *BAR_KEY,
            row_number().over(version_window).alias("version"),
            "close",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def build_load_run_report(downloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the total, invalid, duplicate, clean, inserted and updated rows for each run.

    ``stored`` is the core table before the first run. A run without a valid row is ``aborted``.
    """
    is_valid = isnull("reason")
    stored = filter_to_matching_dates(
        stored, downloads.select(parse_date("price_date").alias("trade_date"))
    )
    key_counts = (
        validate_prices(downloads)
        .groupBy(
            "run_date", *(when(is_valid, col(name)).alias(name) for name in BAR_KEY)
        )
        .agg(count("*").alias("copies"))
        .join(stored.select(*BAR_KEY, lit(True).alias("stored")), list(BAR_KEY), "left")
        .withColumn("first_run", F.min("run_date").over(Window.partitionBy(*BAR_KEY)))
    )
    rows_read = F.sum("copies")
    rows_clean = count("ticker")
    rows_invalid = F.sum(when(isnull("ticker"), col("copies")).otherwise(0))
    rows_inserted = expr(
        "count_if(ticker IS NOT NULL AND stored IS NULL AND run_date = first_run)"
    )
    return key_counts.groupBy("run_date").agg(
        rows_read.alias("rows_read"),
        rows_invalid.alias("rows_invalid"),
        (rows_read - rows_invalid - rows_clean).alias("rows_repeated"),
        rows_clean.alias("rows_clean"),
        rows_inserted.alias("rows_inserted"),
        (rows_clean - rows_inserted).alias("rows_updated"),
        when(rows_clean == 0, "aborted").otherwise("loaded").alias("status"),
    )
