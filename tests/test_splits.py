"""Test that partition count grows with table size while partition size stays bounded."""

import pytest
from pyspark.sql import functions as F

from forecourt.operators import best_row
from forecourt.operators.key_set import KeySet
from forecourt.sources.catalog import TANK_SNAPSHOTS
from forecourt.sources.raw import read_source
from forecourt.storage import splits
from forecourt.storage.lake import Lake
from tests.made_up import tank, write_rows

ROWS_PER_FILE = 50


def max_rows_per_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("files_per_core", [2, 6])
def test_rows_per_partition_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch, files_per_core
):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 6_000)
    table_path = tmp_path / "tank_snapshots.parquet"
    original_conf = spark.conf.getAll
    file_count = files_per_core * spark.sparkContext.defaultParallelism
    for file_index in range(file_count):
        tanks = [
            tank(f"{file_index}-{i}", "2024-01-01", "1") for i in range(ROWS_PER_FILE)
        ]
        write_rows(table_path / f"{file_index}.parquet", TANK_SNAPSHOTS, tanks)
    (table_path / "_SUCCESS").touch()

    lake_df = Lake(spark, str(tmp_path)).read_folder(
        table_path.name, TANK_SNAPSHOTS.ddl
    )
    for df in (read_source(spark, str(tmp_path), TANK_SNAPSHOTS), lake_df):
        assert (df.count(), max_rows_per_partition(df)) == (
            file_count * ROWS_PER_FILE,
            ROWS_PER_FILE,
        )
        assert df.sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_reader_inherits_session_config_and_keeps_smaller_split_size(spark, settings):
    settings({"spark.sql.parquet.binaryAsString": "true", splits.SPLIT_SETTING: "1g"})
    reader_conf = splits.with_small_splits(spark).conf
    assert reader_conf.get("spark.sql.parquet.binaryAsString") == "true"
    assert reader_conf.get(splits.SPLIT_SETTING) == str(splits.SPLIT_BYTES)
    settings({splits.SPLIT_SETTING: "2MB"})
    assert splits.with_small_splits(spark) is spark


@pytest.mark.parametrize("splits_per_core", [2, 6])
def test_dedup_keys_per_partition_do_not_grow_with_table_size(
    spark, settings, monkeypatch, splits_per_core
):
    # With the default size settings, AQE would coalesce this small input into one partition.
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    settings({f"spark.sql.adaptive.{name}": "1" for name in size_settings})
    key_dfs, original_conf = [], spark.conf.getAll
    monkeypatch.setattr(
        best_row, "KeySet", lambda keys_df: key_dfs.append(keys_df) or KeySet(keys_df)
    )
    split_count = splits_per_core * spark.sparkContext.defaultParallelism
    duplicated_df = spark.range(
        2 * split_count * ROWS_PER_FILE, numPartitions=split_count
    ).selectExpr("id DIV 2 AS key")

    deduplicated_df = best_row.resolve_duplicates(
        duplicated_df, ["key"], lambda df: df.distinct()
    )
    assert sorted(key for (key,) in deduplicated_df.collect()) == list(
        range(split_count * ROWS_PER_FILE)
    )
    assert max_rows_per_partition(*key_dfs) <= ROWS_PER_FILE
    assert deduplicated_df.sparkSession is spark and spark.conf.getAll == original_conf
