"""Tests for intermediate table storage and Spark session configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from shelfcast.session import get_session
from shelfcast.sources.scratch import get_shared_folder
from shelfcast.sources.warehouse import read_table
from shelfcast.streaming.daily_demand import DailyDemandJob


def local_path(uri):
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_existing_session_config(spark, configure):
    configure("spark.sql.files.openCostInBytes", "123")
    assert get_session().conf.get("spark.sql.files.openCostInBytes") == "123"


def test_reads_and_streams_do_not_modify_session_config(
    spark, empty_warehouse, tmp_path
):
    session = spark.newSession()
    original_conf = session.conf.getAll

    read_table(session, empty_warehouse, "route_sales")
    DailyDemandJob(session, str(tmp_path / "inbox"), str(tmp_path / "job")).catch_up()

    assert session.conf.getAll == original_conf
