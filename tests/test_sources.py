"""Tests for provider file and topic sources. All file contents are synthetic."""

import os
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import count, count_distinct

from quotemill.errors import EmptyInputError, MissingColumnError
from quotemill.operators.cleaning import clean_prices
from quotemill.schemas import DOWNLOAD_FILES
from quotemill.sources import price_files, topics, wide_files
from tests.building import at, day, make_price_downloads, make_df
from tests.comparing import assert_same_rows

WIDE_CSV = (
    "Ticker,BBB,AAA,AAA,AAA,CCC\r\n"
    "Price,Close,Volume,Close,Close,Close\r\n"
    "2026-01-05,2.5,100,1.5,9.9,3.5\r\n"
    "\r\n"
    "2026-01-06,,200"
)


def make_download_files(*files):
    return make_df(
        DOWNLOAD_FILES, [(file_id, at(0), *file) for file_id, file in enumerate(files)]
    )


def test_flatten_files_returns_one_row_per_line_and_requested_ticker():
    flattened_df = wide_files.flatten_files(
        make_download_files(
            (" aaa,BBB,AAA,DDD", WIDE_CSV), (None, WIDE_CSV), ("AAA", None)
        )
    )
    assert_same_rows(
        flattened_df.select(
            "line_no", "ticker", "price_date", "open", "close", "volume"
        ),
        [
            (3, "AAA", "2026-01-05", None, "1.5", "100"),
            (3, "BBB", "2026-01-05", None, "2.5", None),
            (5, "AAA", "2026-01-06", None, None, "200"),
            (5, "BBB", "2026-01-06", None, None, None),
        ],
    )


def test_find_missing_tickers_flags_empty_downloads():
    missing_df = wide_files.find_missing_tickers(
        make_download_files(("aaa,ddd,DDD", WIDE_CSV), ("AAA", None), (None, WIDE_CSV))
    )
    assert_same_rows(missing_df, [(0, "DDD", False), (1, "AAA", True)])


def test_validate_files_rejects_missing_required_fields():
    files_df = make_download_files(
        ("AAA", WIDE_CSV),
        ("X", WIDE_CSV),
        ("A", "T,A\nP,Volume"),
        ("A", "T,A\nP,Close"),
    )
    assert_same_rows(
        wide_files.validate_files(files_df).select("file_id", "reason"),
        enumerate([None, "nothing_delivered", "no_close_field", "no_volume_field"]),
    )


def test_wide_file_ids_are_ordered_by_modification_time(spark, tmp_path):
    for name, mtime in (("a.csv", 2), ("b.csv", 1), ("c.csv", 2)):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = wide_files.read_wide_files(spark, str(tmp_path), "AAA")
    expected = [(1_000_001, "b.csv"), (2_000_002, "a.csv"), (2_000_003, "c.csv")]
    assert_same_rows(files_df.select("file_id", "body"), expected)


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", 'Volume,Date,Ticker,Close\n,2026-01-05, AAA,"1,5"\n'),
        (
            "json",
            '{"ticker": " AAA", "price_date": "2026-01-05", "close": "1,5", "volume": null}',
        ),
    ],
)
def test_read_price_files_resolves_columns_by_name(
    spark, tmp_path, file_format, content
):
    (tmp_path / "prices").write_text(content)
    raw_df = price_files.read_price_files(spark, str(tmp_path), file_format)
    assert_same_rows(
        raw_df.select("ticker", "price_date", "open", "close", "volume"),
        [(" AAA", "2026-01-05", None, "1,5", None)],
    )


@pytest.mark.parametrize(
    ("file_format", "content", "error"),
    [
        ("csv", "", EmptyInputError),
        ("csv", "ticker,price_date,close,volume\n", EmptyInputError),
        ("csv", "ticker,price_date,close\nAAA,2026-01-05,1\n", MissingColumnError),
        ("json", "", EmptyInputError),
        ("json", '{"ticker": "AAA", "close": "1", "volume": "1"}', MissingColumnError),
    ],
)
def test_read_price_files_raises_on_empty_input_or_missing_columns(
    spark, tmp_path, file_format, content, error
):
    (tmp_path / "prices").write_text(content)
    with pytest.raises(error):
        price_files.read_price_files(spark, str(tmp_path), file_format)


def test_six_month_lookback_clamps_to_last_day_of_shorter_month():
    raw_df = make_price_downloads(
        (0, "AAA", "2026-02-27", "1"),
        (0, "AAA", "2026-02-28", "2"),
        (0, "BBB", "2026-03-01", "3"),
    )
    recent_df = price_files.get_recent_prices(
        raw_df, make_df("ticker string", [("AAA",)]), date(2026, 8, 31)
    )
    assert_same_rows(recent_df.select("ticker", "close"), [("AAA", 2.0)])


def test_parses_topic_addresses():
    assert topics.topic_at("kafka://a:1,b:2/ticks") == topics.KafkaTopic(
        "a:1,b:2", "ticks"
    )
    rate_limited_topic = topics.topic_at("kafka://a:1/ticks?maxOffsetsPerTrigger=9")
    assert rate_limited_topic == topics.KafkaTopic(
        "a:1", "ticks", {"maxOffsetsPerTrigger": "9"}
    )
    assert topics.topic_at("hdfs:///ticks") == topics.FolderTopic("hdfs:///ticks")
    with pytest.raises(ValueError):
        topics.topic_at("kafka://a:1")


def test_kafka_records_map_to_messages_and_back():
    records_df = make_df(
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [(b"AAA", b"{}", 3, 17, datetime(2026, 6, 8, 14, tzinfo=UTC))],
    )
    messages_df = topics.from_kafka_records(records_df)
    assert_same_rows(messages_df, [(17 * 65_536 + 3, None, "AAA", "{}", at(0))])
    assert_same_rows(topics.to_kafka_records(messages_df), [("AAA", "{}")])


def test_kafka_message_ids_are_unique_across_partitions_and_increase_with_offset():
    partition_offsets = [
        (partition, offset) for offset in (0, 1, 2**40) for partition in (0, 1, 9_999)
    ]
    records_df = make_df(
        "partition int, offset bigint, key binary, value binary, timestamp timestamp",
        partition_offsets,
    )
    ids = [row.msg_id for row in topics.from_kafka_records(records_df).collect()]
    assert ids == sorted(set(ids))


@pytest.mark.parametrize("larger", ["old", "new"])
@pytest.mark.parametrize(
    ("file_format", "header", "line"),
    [
        ("csv", "Ticker,Date,Close,Volume\n", "AAA,2026-01-05,%d,1\n"),
        (
            "json",
            "",
            '{"ticker": "AAA", "price_date": "2026-01-05", "close": %d, "volume": 1}\n',
        ),
    ],
)
def test_deduplication_keeps_last_row_of_latest_file(
    spark, tmp_path, configure, file_format, header, line, larger
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    for mtime, name in enumerate(["old", "new"], start=1):
        (tmp_path / name).write_text(
            header + line % 9 * 90 * (name == larger) + line % mtime
        )
        os.utime(tmp_path / name, (mtime, mtime))
    raw_df = price_files.read_price_files(spark, str(tmp_path), file_format, day(1))
    assert_same_rows(clean_prices(raw_df)["run_date", "close"], [(day(1), 2.0)])


def test_reads_csv_files_with_different_schemas(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(
        "\ufeffTicker,Date,Close,Volume\r\nAAA,2026-01-05,1,10\r\n"
    )
    (tmp_path / "c.csv").write_text(
        'volume,"a, note",close,open,price_date,ticker\n20,x,2,3,day,BBB'
    )
    raw_df = price_files.read_price_files(spark, str(tmp_path), "csv")
    assert_same_rows(
        raw_df["ticker", "open", "close", "volume"],
        [
            ("AAA", None, "1", "10"),
            ("BBB", "3", "2", "20"),
        ],
    )


def test_only_multiline_csv_files_are_read_in_a_single_partition(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    for name, ticker in (("plain", '"AAA"'), ("broken", '"B\nB"')):
        (tmp_path / name).write_text(
            "Ticker,Date,Close,Volume\n" + f"{ticker},day,1,1\n" * 500
        )
    raw_df = price_files.read_price_files(spark, str(tmp_path), "csv")
    by_ticker = raw_df.selectExpr("ticker", "spark_partition_id() AS task").groupBy(
        "ticker"
    )
    counts_df = by_ticker.agg(count("*"), count_distinct("task") > 1)
    assert_same_rows(counts_df, [("AAA", 500, True), ("B\nB", 500, False)])
