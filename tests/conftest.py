import pytest

from stockroom.session import build_session
from stockroom.sources.warehouse import REWRITE_BYTES_SETTING, Warehouse
from tests import odd_tables
from tests.support import MANY_SLICES_CONF, get_data_folder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_slices(spark):
    with settings(spark, MANY_SLICES_CONF):
        yield


@pytest.fixture(params=["rewritten", "patched"])
def upserts(request, spark, monkeypatch):
    """Run a test with both upsert strategies: a full rewrite (small tables) and a patch (large tables)."""
    monkeypatch.setattr("stockroom.sources.warehouse.PATCH_SHARE", 1000)
    with settings(
        spark, {REWRITE_BYTES_SETTING: "0"} if request.param == "patched" else {}
    ):
        yield request.param


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of three datasets: the shared sample, small edge-case tables and empty tables."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(edge_case_dir, odd_tables.build_tables(seed=7))
    odd_tables.write(empty_dir, {})
    return {
        "sample": get_data_folder("sf0.001"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, spark, folders):
    with settings(spark, MANY_SLICES_CONF if request.param == "odd" else {}):
        yield folders[request.param]
