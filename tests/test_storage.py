"""Test atomic commits, lake folders and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from forecourt.errors import MissingInputError, SettingsError
from forecourt.storage.lake import Lake
from forecourt.storage.scratch import CHECKPOINT_SETTING, scratch_folder


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_folder_raises_without_success_marker(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.write_folder("t", spark.range(3))
    (tmp_path / "t" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="unfinished"):
        lake.read_folder("t", "id bigint")


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert Path(scratch_folder(spark, "x").removeprefix("file:")).is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "x")
