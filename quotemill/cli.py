"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from quotemill import schemas
from quotemill.errors import DataError
from quotemill.functions.text import ticker_list
from quotemill.operators.baskets import basket_members
from quotemill.operators.quotes import PriorCloses
from quotemill.operators.reports import peek_messages
from quotemill.plans import (
    analytics,
    dashboard,
    ingest,
    nightly,
    sql_script,
    tick_archive,
)
from quotemill.queries import daily, intraday, live, loading, models, quality, reports
from quotemill.session import build_session
from quotemill.sources import price_files, wide_files
from quotemill.sources.topics import topic_at
from quotemill.storage.scratch import checkpoint_to_parquet
from quotemill.storage.warehouse import MINUTE_CANDLES, STOCK_PRICES, Warehouse
from quotemill.streaming import activity, block_impact, marking, metrics, timely
from quotemill.streaming.consumer import REJECTED_MESSAGES, start_consumer
from quotemill.streaming.producer import start_producer
from quotemill.streaming.runner import (
    DEFAULT_TRIGGER_SECONDS,
    StreamRunner,
    await_streams,
)
from quotemill.streaming.upkeep import compacting

QUERIES = {
    name: function
    for module in (loading, quality, reports, daily, intraday, live, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _start_alerts(messages: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
    return marking.start_price_alerts(
        messages, runner, _load_prior_closes(runner.warehouse)
    )


STREAM_JOBS = {
    "candles-and-quotes": start_consumer,
    "closed-candles": timely.start_closed_candles,
    "trade-order-candles": activity.start_trade_order_candles,
    "dedup": timely.start_tick_dedup,
    "sliding-vwap": activity.start_sliding_vwap,
    "bursts": activity.start_trading_bursts,
    "metrics": metrics.start_trigger_metrics,
    "block-impact": block_impact.start_block_impact,
    "alerts": _start_alerts,
}
_APPEND_TABLES = (
    MINUTE_CANDLES,
    REJECTED_MESSAGES,
    activity.MINUTE_SLOTS,
    activity.BURST_SLOTS,
    activity.SLIDING_TOTALS,
    block_impact.BLOCK_IMPACT,
    block_impact.UNMATCHED_TICKS,
    marking.BASKET_MOVES,
    marking.PRICE_ALERTS,
    metrics.TRIGGER_ACTIVITY,
    tick_archive.TICK_ARCHIVE,
    timely.CLOSED_CANDLES,
    timely.DISTINCT_TICKS,
    timely.UNCHECKED_TICKS,
    timely.UNTIMELY_TICKS,
)

_TOPIC_OPTION = {
    "type": topic_at,
    "required": True,
    "help": "kafka://host:port/name, or a folder",
}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--format": {
        "choices": ["parquet", *price_files.FILE_FORMATS],
        "default": "parquet",
    },
    "--day": {"type": date.fromisoformat, "help": "yyyy-mm-dd"},
    "--retry-delay": {
        "type": float,
        "default": nightly.RETRY_DELAY_SECONDS,
        "help": "seconds",
    },
    "--tickers": {"required": True, "help": "comma-separated tickers to load"},
    "--only": {"help": "comma-separated tickers to take; by default all"},
    "--ticks": {"help": "Parquet ticks to use instead of the warehouse's archive"},
    "--store-indicators": {
        "action": "store_true",
        "help": "also store every bar's indicators",
    },
    "--compact-seconds": {
        "type": float,
        "default": 600.0,
        "help": "pause between compactions",
    },
    "ticker": {"help": "the ticker, exactly as the feed spells it"},
    "--months": {
        "type": int,
        "help": "how many months of history to load; by default all",
    },
    "--history": {
        "action": "store_true",
        "help": "keep the closes that the run replaces",
    },
    "--ticker": {"help": "the ticker to chart or to compare others with"},
    "--live": {"action": "store_true", "help": "refresh only what live prices change"},
    "--source": _TOPIC_OPTION,
    "--topic": _TOPIC_OPTION,
    "--job": {"choices": STREAM_JOBS, "default": "candles-and-quotes"},
    "--trigger-seconds": {"type": int, "default": DEFAULT_TRIGGER_SECONDS},
    "--drain": {"action": "store_true", "help": "handle what has arrived, then stop"},
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    "--output": {
        "help": "new folder for the whole result as Parquet, instead of printing"
    },
    "script": {"type": Path, "help": "file of SQL statements, separated by semicolons"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_DOWNLOAD_OPTIONS = ("--input", "--format", "--day", "--only", "--months")
_STREAM_OPTIONS = ("--warehouse", "--topic", "--trigger-seconds", "--drain")
_CONSUMER_OPTIONS = (*_STREAM_OPTIONS, "--compact-seconds")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a message and a non-zero status on invalid or missing data."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (DataError, FileNotFoundError) as error:
        sys.exit(f"quotemill: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Market-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("init", _init, "--warehouse")
    add_command(
        "nightly",
        _nightly,
        "--warehouse",
        *_DOWNLOAD_OPTIONS,
        "--history",
        "--retry-delay",
    )
    add_command("ingest-wide", _ingest_wide, "--warehouse", "--input", "--tickers")
    add_command("resume", _resume, "--warehouse")
    add_command("analytics", _analytics, "--warehouse", "--store-indicators")
    add_command("dashboard", _dashboard, "--warehouse", "--live")
    add_command("chart", _chart, "ticker", "--warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("unused", _unused, "--warehouse")
    add_command("import-ticks", _import_ticks, "--warehouse", "--input")
    add_command("archive", _archive, "--warehouse", "--topic")
    add_command("backfill", _backfill, "--warehouse", "--ticks", "--day")
    add_command("produce", _produce, "--source", "--only", *_STREAM_OPTIONS)
    add_command("consume", _consume, "--job", *_CONSUMER_OPTIONS)
    add_command("mark-baskets", _mark_baskets, "--input", *_CONSUMER_OPTIONS)
    add_command("peek", _peek, "--topic", "--rows")
    add_command("sql", _sql, "script", "--warehouse", "--rows", "--output")
    add_command("query", _query, "name", "--input", "--ticker", "--rows", "--output")
    return parser


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse layers and tables if they do not exist."""
    Warehouse(spark, args.warehouse).create()


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load long-format price downloads for a run date (default: today) and rebuild analytics."""
    run_date = args.day or datetime.now(UTC).date()
    if args.format == "parquet":
        downloads = spark.read.schema(schemas.PRICE_DOWNLOADS).parquet(args.input)
    else:
        downloads = price_files.read_price_files(
            spark, args.input, args.format, run_date
        )
    if args.months:
        downloads = price_files.filter_recent_months(downloads, run_date, args.months)
    if args.only:
        downloads = price_files.filter_by_tickers(
            downloads, _parse_tickers(spark, args.only)
        )
    warehouse = Warehouse(spark, args.warehouse)
    nightly.run_nightly(warehouse, downloads, run_date, args.retry_delay, args.history)


def _ingest_wide(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of wide-format provider files into the core prices table."""
    files = wide_files.read_wide_files(spark, args.input, args.tickers)
    ingest.ingest_wide_files(Warehouse(spark, args.warehouse), files)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume an interrupted load by upserting staged rows into the core layer."""
    ingest.upsert_staged(Warehouse(spark, args.warehouse))


def _analytics(spark: SparkSession, args: Namespace) -> None:
    """Define the indicator views and rebuild the ticker summary from the core prices."""
    warehouse = Warehouse(spark, args.warehouse)
    analytics.rebuild_analytics(warehouse)
    if args.store_indicators:
        analytics.store_indicators(warehouse, warehouse.table(STOCK_PRICES).read())


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard datasets."""
    refresh = dashboard.refresh_live if args.live else dashboard.refresh_dashboard
    refresh(Warehouse(spark, args.warehouse))


def _chart(spark: SparkSession, args: Namespace) -> None:
    """Print a ticker's latest 60 closing prices from the live candles."""
    dashboard.poll_chart(Warehouse(spark, args.warehouse), args.ticker).show(60)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in the tables written by streaming jobs."""
    warehouse = Warehouse(spark, args.warehouse)
    for spec in _APPEND_TABLES:
        warehouse.table(spec).compact()


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List data folders that no table has referenced for an hour and are safe to delete."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _import_ticks(spark: SparkSession, args: Namespace) -> None:
    """Import decoded ticks from Parquet files into the tick archive."""
    ticks = spark.read.schema(schemas.TICKS).parquet(args.input)
    tick_archive.import_ticks(Warehouse(spark, args.warehouse), ticks)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append new ticks from the topic to the tick archive."""
    tick_archive.archive_messages(
        Warehouse(spark, args.warehouse), args.topic.read_messages(spark)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill minute candles from the tick archive for one day or all days."""
    ticks = spark.read.schema(schemas.TICKS).parquet(args.ticks) if args.ticks else None
    tick_archive.backfill_candles(Warehouse(spark, args.warehouse), ticks, args.day)


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish the trades in a stream of raw feed frames as tick messages."""
    frames = args.source.stream_frames(spark)
    subscriptions = None if args.only is None else _parse_tickers(spark, args.only)
    await_streams(
        start_producer(
            frames, _create_stream_runner(spark, args), args.topic, subscriptions
        )
    )


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the tick topic (default: maintain minute candles and live quotes)."""
    runner = _create_stream_runner(spark, args)
    _await_streams(
        STREAM_JOBS[args.job](args.topic.stream_messages(spark), runner), runner, args
    )


def _mark_baskets(spark: SparkSession, args: Namespace) -> None:
    """Continuously mark the watchlists in a Parquet file to market using the tick topic."""
    runner = _create_stream_runner(spark, args)
    messages = args.topic.stream_messages(spark)
    watchlists = spark.read.schema(schemas.WATCHLISTS).parquet(args.input)
    members = checkpoint_to_parquet(basket_members(watchlists))
    closes = _load_prior_closes(runner.warehouse)
    _await_streams(
        marking.start_basket_moves(messages, runner, closes, members), runner, args
    )


def _peek(spark: SparkSession, args: Namespace) -> None:
    """Print the first raw messages of the tick topic."""
    peek_messages(args.topic.read_messages(spark), args.rows).show(
        args.rows, truncate=False
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script atomically on the warehouse and output the result of its last query."""
    result = sql_script.run_script_file(Warehouse(spark, args.warehouse), args.script)
    if result is not None:
        _write_or_show(result, args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a warehouse or a folder of datasets."""
    query = QUERIES[args.name]
    kwargs = {"ticker": args.ticker} if args.ticker else {}
    if kwargs and "ticker" not in inspect.signature(query).parameters:
        sys.exit(f"quotemill: {args.name} takes no ticker")
    _write_or_show(query(spark, args.input, **kwargs), args)


def _create_stream_runner(spark: SparkSession, args: Namespace) -> StreamRunner:
    return StreamRunner(
        Warehouse(spark, args.warehouse), args.trigger_seconds, args.drain
    )


def _await_streams(
    streams: list[StreamingQuery], runner: StreamRunner, args: Namespace
) -> None:
    sink_tables = [
        table
        for table in runner.warehouse.opened_tables()
        if table.spec in _APPEND_TABLES
    ]
    with compacting(sink_tables, args.compact_seconds):
        await_streams(streams)


def _parse_tickers(spark: SparkSession, listed: str) -> DataFrame:
    return spark.tvf.explode(ticker_list(lit(listed))).toDF("ticker")


def _load_prior_closes(warehouse: Warehouse) -> PriorCloses:
    return PriorCloses(warehouse.table(STOCK_PRICES).read())


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
