import os
import random
from pathlib import Path

import pytest

from skuloom import Store, build_session
from skuloom.operators.skew import GROUP_LIMIT_SETTING
from skuloom.sources.catalogs import CatalogRegistry
from skuloom.sources.tables import read_table
from tests.awkward import make_edge_case_tables
from tests.side_by_side import ConcurrentTestRunner
from tests.support import load_tables, write_tables


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "side_by_side: may run while other such tests do"
    )
    config.pluginmanager.register(ConcurrentTestRunner(threads=8), "side_by_side")


def drop_cluster_settings(session):
    """Unset cluster-only Hadoop settings, since every write task deserializes the whole config."""
    # Load JobConf first: it registers defaults that would otherwise restore the settings later.
    session._jvm.org.apache.hadoop.mapred.JobConf()
    hadoop_conf = session._jsc.hadoopConfiguration()
    unused_key_pattern = (
        r"^(yarn|dfs|ipc|ha|ftp|mapreduce|hadoop(?!\.tmp)|fs\.(s3a|azure|viewfs))\."
    )
    for key in list(hadoop_conf.getValByRegex(unused_key_pattern)):
        hadoop_conf.unset(key)


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            # Query planning dominates test time, so the fast C1 JIT compiler performs best.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    drop_cluster_settings(session)
    yield session
    pytestconfig.pluginmanager.get_plugin("side_by_side").finish()
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that plans as if for large, skewed input, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Marquesas")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def tables(awkward_dir):
    return load_tables(awkward_dir)


@pytest.fixture(scope="session")
def registry(spark, awkward_dir):
    return CatalogRegistry(read_table(spark, awkward_dir, "catalog_sources"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def catalog():
    """Generate synthetic listings, mostly without a brand, with names from a small vocabulary."""
    rng = random.Random(0)
    vocabulary = (
        [
            "brass",
            "folding",
            "heavy duty",
            "cordless",
            "slim",
            "outdoor",
            "magnetic",
            "nylon",
        ],
        [
            "padlock",
            "hose clamp",
            "drill bit",
            "glue gun",
            "air filter",
            "pulley",
            "mixer tap",
        ],
        [f"{size} mm" for size in range(5, 200, 13)],
        ["red", "silver", "black", "green", ""],
    )
    return [
        {
            "supplier": f"s{rng.randrange(5)}",
            "external_id": str(listing_id),
            "sku": rng.choice(["", f"K{rng.randrange(300)}"]),
            "manufacturer_sku": rng.choice(["", f"M{rng.randrange(20)}"]),
            "brand": rng.choice(["", "", "", "FERRO", "LUMA"]),
            "name": " ".join(map(rng.choice, vocabulary)).strip(),
        }
        for listing_id in range(300)
    ]
