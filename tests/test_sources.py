"""Tests for table storage, including failed writes, batch replays and expiry."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from larder.session import run_together
from larder.settings import BUCKET_ROWS, Setting
from larder.sources import scratch
from larder.sources.batches import AppendTable, UpsertTable
from larder.sources.datasets import Dataset
from larder.sources.expiring import ExpiringStore
from larder.sources.jdbc import Database, DependentObjectsError, TableDefinition
from larder.sources.retention import find_obsolete_folders
from larder.sources.snapshots import Snapshots
from tests.catalogues import frame
from tests.support import configured, rows

NOON = datetime(2026, 1, 25, 12)
HOUR = timedelta(hours=1)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dataset.read()
    previous_df = dataset.publish(spark.range(2))
    with pytest.raises(PySparkException), dataset.publishing() as version:
        version.write(spark.range(5))
        version.write(spark.range(1).selectExpr("1 / id AS broken"), "second")
    assert rows(dataset.read()) == [(0,), (1,)]

    dataset.publish(dataset.read().selectExpr("id + 10 AS shifted"))
    assert rows(dataset.read(), "shifted") == [(10,), (11,)]
    assert rows(previous_df) == [(0,), (1,)]
    assert len(dataset.obsolete_paths()) == 2
    assert dataset.current().path not in dataset.obsolete_paths()


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    materialized = scratch.materialize(spark.range(3))
    assert {str(tmp_path) in path for path in materialized.inputFiles()} == {True}


def test_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark)


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_table():
        return Path(urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    outer_path = write_table()
    with scratch.scratch_scope(spark):
        inner_paths = [write_table(), *run_together(spark, write_table)]
    assert [path.exists() for path in (outer_path, *inner_paths, write_table())] == [
        True,
        False,
        False,
        True,
    ]


def test_shuffle_cleanup_is_enabled_only_within_context(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with configured(spark, {conf_key: "false"}):
        with scratch.releasing_shuffles(spark):
            with scratch.releasing_shuffles(spark):
                counts = scratch.materialize(
                    spark.range(9).groupBy(F.expr("id % 2")).count()
                )
            assert spark.conf.get(conf_key) == "true"
        assert spark.conf.get(conf_key) == "false" and rows(counts) == [(0, 5), (1, 4)]


def test_settings_parse_numbers_and_byte_sizes(spark):
    assert Setting("unset", "2MB").get(spark) == 2 * 1024**2
    assert Setting("unset", "-1").get(spark) == -1
    with pytest.raises(ValueError, match="unset"):
        Setting("unset", "many").get(spark)


def test_measured_size_accounts_for_variable_length_values(spark):
    df = frame(
        spark,
        "text string, tags array<string>",
        [("é" * 500, ["x" * 2000]), (None, None)],
    )
    for measured in (scratch.measure(df), scratch.materialize_measured(df)):
        assert measured.rows == 2
        assert 3000 < measured.size < 3200


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.write(0, spark.range(1))
    table.write(1, spark.range(7, 8))
    table.write(1, spark.range(1, 2))
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.read(before=1)) == [(0,)]


def test_compaction_drops_superseded_rows_and_preserves_result(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, age int", ["id"], ["age"], compact_every=2
    )
    for batch_id, age in enumerate([5, 3, 9, 1, 4]):
        table.upsert(
            batch_id, spark.range(batch_id + 1).selectExpr("id", f"{age} AS age")
        )
    assert rows(table.read()) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 4)]
    assert rows(table.read(before=3)) == [(0, 3), (1, 3), (2, 9)]
    assert table.scan().count() == 4 + 5

    obsolete = find_obsolete_folders(spark, str(tmp_path))
    assert [Path(path).parent.name for path in obsolete] == ["batches"] * 4 + [
        "compacted"
    ]
    assert not [
        path for path in obsolete for file in table.scan().inputFiles() if path in file
    ]


def test_cache_entries_expire_after_ttl(spark, tmp_path):
    def make_entries_df(**entries):
        return frame(
            spark, "cache_key string, cache_value double", list(entries.items())
        )

    store = ExpiringStore(Dataset(spark, str(tmp_path)))
    assert rows(store.live(NOON)) == []
    store.put(make_entries_df(kept=1.0, changed=1.0), NOON, HOUR)
    store.put(make_entries_df(changed=2.0), NOON + HOUR / 2, HOUR)
    updated = ("changed", 2.0, NOON + 1.5 * HOUR)
    unchanged = ("kept", 1.0, NOON + HOUR)
    assert rows(store.live(NOON + HOUR / 2)) == [updated, unchanged]
    assert rows(store.live(NOON + HOUR)) == [updated]


def test_backfill_does_not_change_latest_snapshot(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path), "foods")
    snapshots.take(spark.range(2), NOON)
    snapshots.take(spark.range(1), NOON - HOUR)
    Path(tmp_path, "foods_20300101_000000", "stopped").mkdir(parents=True)
    assert snapshots.run_times() == [NOON - HOUR, NOON]
    assert [
        snapshots.dataset(run).read().count() for run in (NOON - HOUR, NOON, None)
    ] == [1, 2, 2]


def test_database_round_trip_preserves_values_and_enforces_keys(spark):
    parent = TableDefinition("parent", "key", "name", {"name": 2}, nullable=("note",))
    child = TableDefinition("child", "id", foreign_keys={"key": "parent"})
    parent_df = frame(
        spark,
        "key bigint, name string, note string, day date, at timestamp_ntz, amount double",
        [
            (key, name, note, NOON.date(), NOON, 0.1)
            for key, name, note in [
                (1, "", None),
                (2, " ", ""),
                (90, "🍙🍙", "é" * 40_000),
            ]
        ],
    )
    child_df = frame(spark, "id bigint, key bigint", [(1, 90)])
    database = replace(Database.embedded(spark), properties={"user": "app"})
    for _ in range(2):
        database.replace_tables([(parent, parent_df), (child, child_df)])
    with pytest.raises(Py4JJavaError, match="(?i)foreign key"):
        database.replace_tables(
            [(parent, parent_df.filter("key < 90")), (child, child_df)]
        )
    assert rows(database.read_table(parent), *parent_df.columns) == rows(parent_df)


def test_database_from_settings_hides_password_and_generates_dialect_ddl(spark):
    # The URL and password are dummy values; no connection is opened.
    dummy_conf = {
        "spark.larder.jdbc.url": "jdbc:postgresql:x",
        "spark.larder.jdbc.password": "made-up",
    }
    with configured(spark, dummy_conf):
        database = Database.from_settings(spark)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
    table_def = TableDefinition("t", "id", "name", {"name": 9}, nullable=("note",))
    df = frame(spark, "id bigint, name string, note string", [])
    assert [
        database.create_statement(table_def, df),
        *database.switch_statements(table_def),
    ] == [
        'CREATE TABLE t_incoming ("id" BIGINT NOT NULL, "name" VARCHAR(9) NOT NULL, "note" TEXT)',
        "ALTER TABLE t_incoming RENAME TO t",
        'ALTER TABLE t ADD PRIMARY KEY ("id")',
        'ALTER TABLE t ADD UNIQUE ("name")',
    ]


def test_table_is_reloaded_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_write = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def write_with_duplicates(*args):
        for _ in range(next(write_counts)):
            original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)
    database = Database.embedded(spark)
    table_def = TableDefinition("numbers", "id")
    database.replace_tables([(table_def, spark.range(3))])
    assert rows(database.read_table(table_def)) == [(0,), (1,), (2,)]


def test_export_replaces_managed_views_and_fails_on_unmanaged_views(spark):
    database = Database.embedded(spark)
    table_def = TableDefinition("numbers", "id")
    views = {"doubled": 'SELECT 2 * "id" AS "twice" FROM numbers'}
    for count in (1, 2):
        database.replace_tables([(table_def, spark.range(count))], views)
    with pytest.raises(DependentObjectsError, match="DOUBLED"):
        database.replace_tables([(table_def, spark.range(3))])
    assert rows(database.read_view("doubled")) == [(0,), (2,)]


def test_key_lookup_prunes_buckets_before_and_after_compaction(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id bigint", compact_every=2, bucket_by="id"
    )
    with configured(spark, {BUCKET_ROWS.key: "200"}):
        for count in (3000, 500, 10):
            table.append(spark.range(count))
    for before_batch_id, expected_count in ((2, 2), (None, 3), (1, 1)):
        pruned = table.scan_for(spark.range(7, 8), before_batch_id)
        assert (
            pruned.count() < 200 and pruned.filter("id = 7").count() == expected_count
        )
    assert table.read().count() == 3510
