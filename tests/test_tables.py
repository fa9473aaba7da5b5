from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from barsmith import Market, Table
from barsmith.sources import tables
from barsmith.sources.files import Folder
from barsmith.sources.ledgers import Ledger
from barsmith.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.support import collect_tuples


def pairs(spark, rows):
    values = ", ".join(map(str, [(0, 0), *rows]))
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value) OFFSET 1")


def test_upserts_and_deletes_match_reference_dict(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "_FOLDERS_PER_TIER", 3)
    rng, expected = random.Random(1), {}
    for step in range(1, 14):
        upsert_keys, delete_keys = rng.sample(range(12), 3), rng.sample(range(12), 2)
        updates = {
            key: [(key, step), (key, -step)][: rng.choice([1, 2])]
            for key in upsert_keys
        }
        table = Table(spark, out, ["key"], col("key"))
        table.upsert(
            pairs(spark, sum(updates.values(), [])),
            pairs(spark, [(key, 0) for key in delete_keys]),
        )
        expected = {
            key: rows for key, rows in expected.items() if key not in delete_keys
        } | updates
        assert collect_tuples(Table(spark, out).read()) == sorted(
            sum(expected.values(), [])
        )
    assert len(table.folders) == 3
    table.set_aside_superseded()
    assert sorted(map(str, Path(out).glob("v*"))) == sorted(table.folders)
    assert collect_tuples(Table(spark, out).read()) == sorted(
        sum(expected.values(), [])
    )


def test_ledger_delivers_each_row_exactly_once_across_compactions(
    spark, as_if_large, out, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLDERS_PER_TIER", 2)
    ledger = Ledger(spark, f"{out}/ledger", ["key"], col("key"))
    derived = Table(spark, f"{out}/derived")
    for keys, new_keys in (
        ([1, 1, 2], [1, 2]),
        ([2, 9], [9]),
        ([], []),
        ([1, 5, 9], [5]),
        ([5], []),
    ):
        ledger.admit(pairs(spark, [(key, 0) for key in keys]))
        assert collect_tuples(ledger.unread(derived), "key") == [
            (key,) for key in new_keys
        ]
        derived.replace(spark.range(0), ledger.mark)


def test_lookup_prunes_folders_by_key_range(spark, as_if_large, out):
    table = Table(spark, out, ["key"], col("key"))
    for min_key in (10, 20, 30):
        table.append(pairs(spark, [(min_key, 1), (min_key + 5, 1)]))
    pruned = table.near(pairs(spark, [(15, 0), (30, 0), (99, 0)]))
    assert collect_tuples(pruned, "key") == [(15,), (30,)]
    assert len(pruned.inputFiles()) == 2


def test_failed_write_preserves_last_committed_version(spark, out):
    table = Table(spark, out, ["key"])
    table.upsert(pairs(spark, [(1, 1)]))
    with pytest.raises(Exception, match="broken"):
        table.upsert(
            spark.range(9).selectExpr(
                "int(id) key", "if(id = 8, raise_error('broken'), 2) value"
            )
        )
    assert collect_tuples(Table(spark, out).read()) == [(1, 1)]


def test_concurrent_writer_is_rejected(spark, out):
    first_writer = Table(spark, out)
    second_writer = Table(spark, out)
    first_writer.replace(pairs(spark, [(1, 1)]))
    with pytest.raises(FileExistsError):
        second_writer.replace(pairs(spark, [(2, 2)]))
    assert collect_tuples(Table(spark, out).read()) == [(1, 1)]


def test_invalid_usage_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()
    with pytest.raises(ValueError, match="no key"):
        Table(spark, out).upsert(pairs(spark, []))
    Table(spark, out, ["key"], col("key")).upsert(pairs(spark, []))
    with pytest.raises(ValueError, match="with its zone"):
        Table(spark, out).upsert(pairs(spark, []))
    with pytest.raises(ValueError, match="has the key"):
        Table(spark, out, ["value"])
    with pytest.raises(ValueError, match="unknown tables"):
        Market(spark, trades=spark.range(1))


def test_preexisting_files_are_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_for_this_run()
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_materialize_uses_checkpoint_folder_and_cleans_up_on_scope_exit(spark):
    def materialize_to_file(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file:"))

    unscoped_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(1))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        get_checkpoint_folder(spark).removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
