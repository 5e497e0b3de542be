"""Tests for the shared workspace, file publishing, model versioning and keyed tables."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_arrow_table, get_physical_plan, collect_sorted_rows
from tillsight.concurrency import run_concurrently
from tillsight.sources import workspace
from tillsight.sources.buckets import read_rows_by_keys
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import (
    join_path,
    publish,
    read_json_document,
    write_json_document,
)
from tillsight.sources.keyed_table import COMPACTION_INTERVAL, KeyedTable
from tillsight.sources.literals import create_literal_df
from tillsight.sources.versions import get_latest_version_path, publish_version


def make_amounts_df(spark, **values):
    return create_literal_df(spark, values.items(), "name string, amount bigint")


def stopped_half_way(path):
    Path(path).mkdir(parents=True)
    raise InterruptedError


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in uri
        for uri in workspace.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master, monkeypatch):
    monkeypatch.delenv("TILLSIGHT_SCRATCH_DIR", raising=False)
    session = Mock()
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    session.conf.get, session.sparkContext.getCheckpointDir.return_value = (
        conf.get,
        None,
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
    conf["spark.sql.warehouse.dir"] = "hdfs:///warehouse"
    assert workspace.get_shared_folder(session) == "hdfs:///warehouse/scratch"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def all_exist(files):
        return all(Path(uri.removeprefix("file://")).exists() for uri in files)

    unscoped_files = workspace.materialize(spark.range(3)).inputFiles()
    with workspace.scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3)).inputFiles()
        )
        assert all_exist(scoped_files)
    assert all_exist(unscoped_files) and not all_exist(scoped_files)


def bucket_pruning_flags(df):
    """Return whether each scan of bucketed files is pruned to a single bucket."""
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and "key_bucket#" in line
    ]
    return [
        bool(re.search(r"PartitionFilters: \[.*key_bucket#\d+ = \d", line))
        for line in scans
    ]


@pytest.mark.parametrize("adds_up", [False, True])
def test_single_key_lookup_scans_one_bucket_per_layer(spark, tmp_path, adds_up):
    table = KeyedTable(
        spark, str(tmp_path), "name", {"amount": F.sum("amount")} if adds_up else {}
    )
    table.upsert(make_amounts_df(spark, **{f"key{i}": i for i in range(100)}))
    table.upsert(make_amounts_df(spark, key7=100, key8=100))
    result_df = table.read(keys=make_amounts_df(spark, key7=0))
    assert bucket_pruning_flags(result_df) and all(bucket_pruning_flags(result_df))
    assert collect_sorted_rows(result_df) == [("key7", 107 if adds_up else 100)]


def test_bucketed_copy_prunes_reads_and_refreshes_when_source_changes(spark, tmp_path):
    source_dir = tmp_path / "my data/sellers.parquet"
    copies_dir = tmp_path / "copies"
    source_dir.mkdir(parents=True)
    keys_df = create_literal_df(spark, [["s1"]], "seller_id string")

    def write_and_look_up(filename, city):
        pq.write_table(
            make_arrow_table("sellers", [(f"s{i}", city, None) for i in range(50)]),
            source_dir / filename,
        )
        result_df = read_rows_by_keys(
            Catalog(spark, str(source_dir.parent)),
            "sellers",
            "seller_id",
            keys_df,
            str(copies_dir),
        )
        assert bucket_pruning_flags(result_df) and all(bucket_pruning_flags(result_df))
        return [city for _, city, _ in collect_sorted_rows(result_df)], len(
            list(copies_dir.glob("sellers/copy-*"))
        )

    assert write_and_look_up("a.parquet", "first") == (["first"], 1)
    assert write_and_look_up("b.parquet", "added") == (["added", "first"], 2)
    assert write_and_look_up("a.parquet", "replaced") == (["added", "replaced"], 3)


def test_existing_output_is_never_overwritten(spark, tmp_path):
    (tmp_path / "result.csv").write_text("keep me")
    with pytest.raises(FileExistsError):
        workspace.resolve_output_folder(spark, str(tmp_path), "result.csv")
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path / "result.csv"), spark.range(1).write.csv)
    assert (tmp_path / "result.csv").read_text() == "keep me"


def test_interrupted_save_preserves_previous_version(spark, tmp_path):
    def save(content):
        publish_version(
            spark,
            str(tmp_path),
            lambda path: write_json_document(spark, join_path(path, "model"), content),
        )

    save({"name": "first"})
    save({"name": "segundo é"})
    with pytest.raises(InterruptedError):
        publish_version(spark, str(tmp_path), stopped_half_way)
    assert read_json_document(
        spark, join_path(get_latest_version_path(spark, str(tmp_path)), "model")
    ) == {"name": "segundo é"}


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_upsert_updates_and_inserts_rows_and_keeps_earlier_versions_readable(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    table = KeyedTable(spark, str(tmp_path), "name")
    table.upsert(make_amounts_df(spark, a=1, b=2, c=3))
    table.upsert(make_amounts_df(spark, b=20, c=None, d=4))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 20),
        ("c", None),
        ("d", 4),
    ]
    table.replace(make_amounts_df(spark, z=0))
    assert collect_sorted_rows(table.read()) == [("z", 0)]
    assert collect_sorted_rows(table.read(as_of=0)) == [("a", 1), ("b", 2), ("c", 3)]


def test_totals_are_correct_after_batch_replay_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "name", {"amount": F.sum("amount")})
    for batch_id in range(COMPACTION_INTERVAL + 1):
        for _ in range(2):
            table.upsert(
                make_amounts_df(spark, **{"all": 1, f"only{batch_id}": batch_id}),
                batch_id,
            )
    assert dict(table.read().collect()) == {
        "all": COMPACTION_INTERVAL + 1,
        **{f"only{n}": n for n in range(COMPACTION_INTERVAL + 1)},
    }
    assert len(table.superseded_paths()) == COMPACTION_INTERVAL
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.upsert(make_amounts_df(spark, all=1), 0)


def test_missing_table_or_version_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        KeyedTable(spark, str(tmp_path), "name").read()
    with pytest.raises(FileNotFoundError, match="nothing has been saved"):
        get_latest_version_path(spark, str(tmp_path))


def test_session_checkpoint_dir_overrides_previously_set_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert workspace.checkpoint_df(spark.range(3)).count() == 3
    assert not list(tmp_path.rglob("part-*"))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    workspace.checkpoint_df(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in checkpoint_dir
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )
