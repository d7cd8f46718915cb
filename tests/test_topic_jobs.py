"""Jobs between topics: stopped and started again between landings, and run again over the same input."""

import json
import os

import pytest

from tests.compare import assert_same, register_views
from tests.conftest import data_folder
from tickwise.sources.tables import read_table
from tickwise.sources.topics import FolderTopic

FOLDER = data_folder("sf0.001")


@pytest.fixture
def tables(duck):
    register_views(duck, FOLDER)
    return duck


def messages(spark):
    return read_table(spark, FOLDER, "sample_messages")


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_batch_published_again_keeps_positions(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    batch = messages(spark).where("key IS NOT NULL").select("key", "value", "timestamp").distinct()
    topic.publish(batch, 0)
    first = {tuple(r) for r in topic.read(spark).collect()}
    topic.publish(batch.repartition(3), 0)
    assert {tuple(r) for r in topic.read(spark).collect()} == first
