"""Tests for the versioned table used as the target of merges and streaming writes."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import CLUSTER_SCALE_CONF, assert_same_rows, settings
from threadtone.runtime import create_inline_table
from threadtone.sources.commits import CommitLog
from threadtone.sources.versioned_table import VersionedTable
from threadtone.streaming.job import upsert_aggregates


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/my table", "key int, n bigint", ["key"])


def rows(table, *values):
    return create_inline_table(table.spark, values, table.schema)


def add(table, batch_id, *values):
    upsert_aggregates(table, rows(table, *values), batch_id, F.sum("n").alias("n"))


def test_merge_upserts_by_key_including_null_keys(table):
    add(table, 0, (1, 1), (2, 1), (None, 1))
    snapshot_df = table.read()
    add(table, 1, (2, 10), (3, 10), (None, 10))
    assert_same_rows(table.read().collect(), [(1, 1), (2, 11), (3, 10), (None, 11)])
    assert_same_rows(snapshot_df.collect(), [(1, 1), (2, 1), (None, 1)])


@pytest.mark.parametrize("key", [0, None])
def test_merge_drops_stale_changes_for_null_and_non_null_keys(table, key):
    table.append(rows(table, (key, 5), (1, 5), (2, 5)))
    table.merge(rows(table), DataFrame.unionByName, newer_by="n")
    changes_df = rows(table, (key, 4), (1, 5), (2, 6), (3, 1))
    table.merge(changes_df, DataFrame.unionByName, newer_by="n")
    assert_same_rows(table.read().collect(), [(key, 5), (1, 5), (2, 5), (2, 6), (3, 1)])


def test_dropping_stale_changes_does_not_reshuffle_remaining_rows(
    spark, tmp_path, capsys
):
    table = VersionedTable(
        spark, str(tmp_path), "key int, n bigint, text string", ["key"]
    )
    table.append(rows(table, (1, 5, "stored"), (2, 5, "stored")))
    changes_df = rows(table, (1, 4, "stale"), (2, 6, "newer")).repartition("key")

    def upsert(target_df, updates_df):
        updates_df.join(target_df.select("key"), "key").explain("formatted")
        return target_df.join(updates_df, "key", "left_anti").union(updates_df)

    with settings(spark, CLUSTER_SCALE_CONF):
        table.merge(changes_df, upsert, newer_by="n")
    shuffles = re.findall(
        r"^\(\d+\) Exchange(.*?)\n\n", capsys.readouterr().out, re.M | re.S
    )
    join_shuffles = [
        shuffle for shuffle in shuffles if "ENSURE_REQUIREMENTS" in shuffle
    ]
    assert join_shuffles and not any("text#" in shuffle for shuffle in join_shuffles)
    assert_same_rows(table.read().collect(), [(1, 5, "stored"), (2, 6, "newer")])


def test_batch_replay_is_idempotent_after_compaction(spark, table):
    table.append(rows(table, (1, 1)), batch_id=0)
    VersionedTable.open(spark, table.folder).compact()
    table.append(rows(table, (1, 1)), batch_id=0)
    table.supersede(rows(table, (9, 9)), batch_id=0)
    add(table, 0, (1, 1))
    assert table.read().collect() == [(1, 1)]


def test_merge_into_compacted_table_rewrites_only_affected_key_range(spark, table):
    table.append(rows(table, *[(key, 1) for key in range(800)]).repartition(8))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.compact()
    files_before = set(table.files())
    add(table, 0, *[(key, 1) for key in range(780, 820)])
    assert (len(files_before), len(files_before - set(table.files()))) == (8, 1)
    assert table.read().agg(count("*"), F.sum("n")).first() == (820, 840)


def test_small_appends_are_compacted_automatically(table, monkeypatch):
    monkeypatch.setattr("threadtone.sources.versioned_table.MAX_SMALL_WRITES", 3)
    for key in range(8):
        table.append(rows(table, (key, 1)), batch_id=key)
    assert len(table.files()) <= 3
    assert_same_rows(table.read().collect(), [(key, 1) for key in range(8)])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = CommitLog(spark, str(tmp_path))
    second_writer = CommitLog(spark, str(tmp_path))
    base_commit = second_writer.newest()
    first_writer.commit(first_writer.newest(), {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit(base_commit, {"by": "second"})
    assert second_writer.newest().record == {"by": "first"}


def test_compaction_does_not_lose_concurrent_write(spark, table, monkeypatch):
    table.append(rows(table, (1, 1)))
    df_class = type(table.read())
    original_repartition = df_class.repartitionByRange

    def repartition_with_concurrent_write(df, *cols):
        monkeypatch.undo()
        table.append(rows(table, (2, 2)))
        return original_repartition(df, *cols)

    monkeypatch.setattr(
        df_class, "repartitionByRange", repartition_with_concurrent_write
    )
    with pytest.raises(FileExistsError):
        VersionedTable.open(spark, table.folder).compact()
    assert_same_rows(table.read().collect(), [(1, 1), (2, 2)])


def test_new_reader_finds_latest_commit(spark, tmp_path):
    writer = CommitLog(spark, str(tmp_path))
    for number in range(1, 20):
        latest_commit = writer.commit(writer.newest(), {"number": number})
        assert CommitLog(spark, str(tmp_path)).newest() == latest_commit


def test_open_raises_if_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, str(tmp_path))
