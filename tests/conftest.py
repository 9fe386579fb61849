from contextlib import chdir

import pytest

from ledewire.session import build_session
from tests import odd_rows
from tests.support import sample_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
        "spark.sql.shuffle.partitions": "3",
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # The tests repeat the same plans, including in streams, so cache the generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repository so the Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session(conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def null_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("null"), **odd_rows.NULL_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request):
    return (
        sample_dir()
        if request.param == "sample"
        else request.getfixturevalue("odd_dir")
    )


@pytest.fixture
def cluster_like(spark):
    """Force small inputs through the code paths for large ones: many partitions and no broadcasts."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.ledewire.broadcastBytes": "0",
            "spark.ledewire.automatonCharacters": "0",
            "spark.ledewire.windowRows": "2",
        },
    ):
        yield
