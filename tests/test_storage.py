import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roamrank.storage import scratch, versions
from roamrank.storage.table import VersionedTable
from tests.support import assert_rows_equal


def make_amounts_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, amount bigint")


def added_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_failed_write_keeps_previous_version_and_leaves_no_orphan_files(spark, output):
    table = VersionedTable(spark, output).replace(make_amounts_df(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            make_amounts_df(spark, (2, 2)).selectExpr("int(raise_error('stop')) AS key")
        )
    assert_rows_equal(table.read(), [(1, 1)])
    assert os.listdir(output) == ["v000001"]


def test_uncommitted_version_is_ignored(spark, output):
    table = VersionedTable(spark, output).replace(make_amounts_df(spark, (1, 1)))
    make_amounts_df(spark, (2, 2)).write.parquet(f"{output}/v000002")
    assert_rows_equal(table.read(), [(1, 1)])
    assert_rows_equal(
        table.append(make_amounts_df(spark, (3, 3))).read(), [(1, 1), (3, 3)]
    )
    assert versions.get_current_version(spark, output).name == "v000003"


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = VersionedTable(spark, str(tmp_path)).replace(make_amounts_df(spark, (1, 1)))
    assert_rows_equal(table.replace(make_amounts_df(spark, (2, 2))).read(), [(2, 2)])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_merge_rewrites_only_affected_partitions(spark, output):
    table = VersionedTable(spark, output, "key div 10")
    table.replace(make_amounts_df(spark, (1, 1), (2, 2), (11, 3), (None, 4)))
    unaffected_files = table.read(["1"]).inputFiles()
    VersionedTable(spark, output, "key").merge(
        make_amounts_df(spark, (1, 10), (None, 10)), added_up
    )
    assert_rows_equal(table.read(), [(1, 11), (2, 2), (11, 3), (None, 14)])
    assert table.read(["1"]).inputFiles() == unaffected_files


def test_merge_is_idempotent_per_batch_id(spark, output):
    table = VersionedTable(spark, output, "key")
    for batch_id in (0, 0, 1, 1):
        table.merge(make_amounts_df(spark, (1, 1)), added_up, batch_id)
    assert_rows_equal(table.read(), [(1, 2)])


def test_compaction_supersedes_old_versions_and_preserves_last_batch_id(spark, output):
    table = VersionedTable(spark, output, "key")
    for batch_id in (0, 1):
        table.append(make_amounts_df(spark, (1, batch_id)), batch_id)
    assert versions.list_superseded_folders(spark, output) == []
    assert_rows_equal(table.compact().read(), [(1, 0), (1, 1)])
    assert versions.list_superseded_folders(spark, output) == [
        f"{output}/v00000{n}" for n in (1, 2)
    ]
    assert table.has_batch(1)


@pytest.mark.parametrize("layout", [{"key": ["key"]}, {"partition": "key % 2"}, {}])
def test_appends_respect_folder_limit_without_rewriting_base_data(
    spark, output, monkeypatch, layout
):
    monkeypatch.setattr("roamrank.storage.table.MAX_FOLDERS", 3)
    rows = [(key, key * 7919) for key in range(5_000)]
    table = VersionedTable(spark, output, **layout).replace(
        make_amounts_df(spark, *rows)
    )
    for batch_id in range(6):
        rows.append((batch_id % 3 * 2, -batch_id))
        table.append(make_amounts_df(spark, rows[-1]), batch_id)
    assert_rows_equal(
        VersionedTable(spark, output).read(),
        dict(rows).items() if "key" in layout else rows,
    )
    partition_folders = (
        versions.get_current_version(spark, output).notes["parts"].values()
    )
    assert all(
        len(folders) <= 3 and folders[0].startswith("v000001")
        for folders in partition_folders
    )
    assert table.has_batch(5)


def test_empty_table_preserves_columns(spark, output):
    stored_df = (
        VersionedTable(spark, output, "key").replace(make_amounts_df(spark)).read()
    )
    assert (stored_df.columns, stored_df.count()) == (["key", "amount"], 0)


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    scoped_file = Path(urlparse(scoped_file).path)
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert scoped_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
