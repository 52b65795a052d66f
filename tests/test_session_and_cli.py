"""Tests for scratch directories, session settings and the CLI."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from lendframe import cli
from lendframe.errors import LendframeError
from lendframe.frames import temporary
from lendframe.session import new_scratch_dir, session_settings
from lendframe.sources import storage


def make_fake_session(master, settings):
    """Return a stub SparkSession for a cluster with dummy addresses."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_dir(spark, "x").startswith("hdfs:///shared/lendframe/x-")
    assert new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_on_cluster_requires_checkpoint_dir(master):
    with pytest.raises(LendframeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_fake_session(master, {}), "x")


def test_session_settings_do_not_override_user_config(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "3"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "3"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_session_settings_persist_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.minPartitionNum"
    with ExitStack() as stack:
        with session_settings(spark, {key: "3"}):
            stack.enter_context(session_settings(spark, {key: "3"}))
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(3), "numbers") as temp_df:
        file, *_ = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert not storage.exists(spark, file)


def test_cli_writes_result_or_reports_error(spark, data_dir, tmp_path, capsys):
    output_args = [
        "--result-dir",
        f"{tmp_path}/result",
        "--result-table",
        "demographics",
    ]
    assert cli.main(["demographic_features", data_dir, *output_args]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.table("demographics").count()
        > 0
    )
    assert cli.main(["build_application_features", str(tmp_path)]) == 1
    assert "Cannot find the table customers" in capsys.readouterr().err
