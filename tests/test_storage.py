"""Tests for atomic commits, idempotent batch writes and cleanup limited to a writer's own files."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_join, collect_list, sort_array, struct

from quotemill.errors import ConstraintError
from quotemill.storage.files import Folder
from quotemill.storage.scratch import new_scratch_path
from quotemill.storage.table import (
    PIECE_COLUMN,
    MicroBatch,
    LastWriteWins,
    Table,
    TableSpec,
)
from quotemill.storage.warehouse import KEYED_TABLES, LAYERS, STOCK_PRICES
from tests.building import make_daily_bars, make_df
from tests.comparing import assert_same_rows

SCHEMA = "id int, value string"
KEYED_TABLE = TableSpec(
    "test.keyed", SCHEMA, ("id",), required=("value",), partition_by="id div 10"
)
LOG_TABLE = TableSpec("test.log", SCHEMA)


def rows(*values):
    return make_df(SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEYED_TABLE)
    table.replace(rows((1, "a"), (2, "b"), (11, "c")))
    return table


def test_upsert_updates_inserts_and_preserves_other_rows(table):
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(rows((2, "B"), (3, "d")))
        assert_same_rows(table.read(), [(1, "a"), (2, "B"), (3, "d"), (11, "c")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b"), (11, "c")])


def test_upsert_does_not_rewrite_other_partitions(table):
    files_before = table.read(["1"]).inputFiles()
    table.upsert(rows((2, "B")))
    assert files_before and table.read(["1"]).inputFiles() == files_before


def test_interrupted_upsert_leaves_table_unchanged(spark, table, monkeypatch, tmp_path):
    def fail_publish(*_):
        raise OSError("the machine is gone")

    monkeypatch.setattr(Folder, "publish_text", fail_publish)
    with pytest.raises(OSError):
        table.upsert(rows((2, "B")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (11, "c")])
    assert Table(
        spark, str(tmp_path), KEYED_TABLE, retention_seconds=0
    ).unused_folders()


@pytest.mark.parametrize("bad", [[(5, "x"), (5, "y")], [(None, "x")], [(5, None)]])
def test_load_rejects_duplicate_keys_and_nulls_in_required_columns(table, bad):
    with pytest.raises(ConstraintError):
        table.load(rows((6, "fine"), *bad))
    assert table.read().count() == 3


def test_replace_partitions_can_empty_a_partition(table):
    table.replace_partitions(rows((21, "e")), ["0"])
    assert_same_rows(table.read(), [(11, "c"), (21, "e")])


def test_batch_append_is_idempotent_per_stream(spark, tmp_path):
    for batch in (
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("one", 1),
        MicroBatch("other", 0),
    ):
        Table(spark, str(tmp_path), LOG_TABLE).append(
            rows((batch.number, batch.stream_id)), batch
        )
    stored_df = Table(spark, str(tmp_path), LOG_TABLE).read()
    assert_same_rows(stored_df, [(0, "one"), (1, "one"), (0, "other")])


def test_appends_merge_in_write_order_before_and_after_compaction(spark, tmp_path):
    def concat_in_write_order(pieces_df):
        ordered_values = sort_array(collect_list(struct(PIECE_COLUMN, "value")))[
            "value"
        ]
        return pieces_df.groupBy("id").agg(
            array_join(ordered_values, "").alias("value")
        )

    table = Table(
        spark,
        str(tmp_path),
        replace(KEYED_TABLE, fold=concat_in_write_order),
        max_pieces=2,
    )
    for letter in "abcde":
        table.append(rows((1, letter)))
    assert_same_rows(table.read(), [(1, "abcde")])
    pieces_df = spark.read.parquet(*table.read().inputFiles())
    assert_same_rows(pieces_df.select("value"), [("ab",), ("cd",), ("e",)])

    table.compact()
    assert len(table.read().inputFiles()) == 1
    table.append(rows((1, "f")))
    assert_same_rows(table.read(), [(1, "abcdef")])


def test_expired_versions_are_removed_only_by_their_writer(spark, tmp_path):
    Table(spark, str(tmp_path), LOG_TABLE).replace(rows((0, "from an earlier run")))
    (other_writer_dir,) = tmp_path.glob("data-*")
    table = Table(spark, str(tmp_path), LOG_TABLE, retention_seconds=0)
    for i in range(4):
        table.replace(rows((i, "own")))
    assert other_writer_dir.exists()
    assert len(list(tmp_path.glob("data-*"))) == 3
    assert_same_rows(table.read(), [(3, "own")])


def make_merge_with_concurrent_step(concurrent_step):
    """Return a table spec whose merge function simulates a concurrent job during a read."""

    def merge(pieces_df):
        concurrent_step()
        return LastWriteWins(KEYED_TABLE.key)(pieces_df)

    return replace(KEYED_TABLE, fold=merge)


def test_conflicting_concurrent_write_is_rejected(spark, table, tmp_path):
    table.upsert(rows((2, "B")))
    stale_writer = Table(
        spark,
        str(tmp_path),
        make_merge_with_concurrent_step(lambda: table.upsert(rows((3, "d")))),
    )
    with pytest.raises(FileExistsError):
        stale_writer.upsert(rows((4, "e")))
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (3, "d"), (11, "c")])


def test_concurrent_compaction_and_append_do_not_conflict(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), replace(KEYED_TABLE, fold=LastWriteWins(KEYED_TABLE.key))
    )
    table.upsert(rows((1, "a"), (2, "a")))
    table.upsert(rows((1, "b")))
    Table(
        spark,
        str(tmp_path),
        make_merge_with_concurrent_step(lambda: table.upsert(rows((1, "c")))),
    ).compact()
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(1, "c"), (2, "a")])

    Table(
        spark,
        str(tmp_path),
        make_merge_with_concurrent_step(table.compact),
        max_pieces=1,
    ).append(rows((2, "d")))
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(table.read(), [(1, "c"), (2, "d")])


def test_superseded_folders_are_listed_only_after_retention_period(
    spark, table, tmp_path
):
    (superseded_dir,) = tmp_path.glob("data-*")
    table.replace(rows((1, "z")))
    assert table.unused_folders() == []
    assert Table(
        spark, str(tmp_path), KEYED_TABLE, retention_seconds=0
    ).unused_folders() == [str(superseded_dir)]


def test_second_writer_cannot_overwrite_published_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_warehouse_creation_is_idempotent(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table(STOCK_PRICES).read()
    warehouse.create()
    assert sorted(path.name for path in Path(warehouse.root).iterdir()) == sorted(
        LAYERS
    )
    for spec in KEYED_TABLES:
        assert_same_rows(warehouse.table(spec).read(), make_df(spec.schema))
    warehouse.table(STOCK_PRICES).load(make_daily_bars(AAA=[1, 2]))
    warehouse.create()
    assert_same_rows(warehouse.table(STOCK_PRICES).read(), make_daily_bars(AAA=[1, 2]))


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "work").startswith("hdfs:///shared/work-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "work")


def test_stale_reader_finds_latest_version_after_intermediate_versions_expire(
    spark, tmp_path
):
    reader, writer = (
        Table(spark, str(tmp_path), LOG_TABLE, retention_seconds=0) for _ in range(2)
    )
    reader.replace(rows((0, "first")))
    for i in range(1, 5):
        writer.replace(rows((i, "later")))
    assert_same_rows(reader.read(), [(4, "later")])
