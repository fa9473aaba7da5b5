from __future__ import annotations

import os
from pathlib import Path

import pytest

from barsmith import Market, session_builder
from barsmith.settings import configure_session
from barsmith.sources.files import Folder
from barsmith.sources.schemas import SCHEMAS
from tests import awkward_market
from tests.support import LARGE_INPUT_CONF, append_file, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", False)
        # Results must not depend on the session time zone, so test in one that observes DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return awkward_market.generate_tables()


@pytest.fixture(scope="session")
def awkward(spark, awkward_tables, tmp_path_factory) -> Market:
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.items():
        append_file(folder, name, rows[::2])
        append_file(folder, name, rows[1::2])
    return Market(spark, str(folder))


@pytest.fixture
def market_of(spark, tmp_path_factory):
    """Return a Market factory that takes rows keyed by table name; omitted tables are empty."""

    def build_market(**tables: list[tuple]) -> Market:
        folder = tmp_path_factory.mktemp("market")
        for name in SCHEMAS:
            append_file(folder, name, tables.get(name, []))
        return Market(spark, str(folder))

    return build_market


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a table's next commit fail after its data files are written."""
    original_publish_text = Folder.publish_text

    def inject_failure(table: str) -> None:
        def fail_once(folder: Folder, name: str, text: str) -> None:
            if not folder.path.endswith(f"/{table}/_versions"):
                return original_publish_text(folder, name, text)
            monkeypatch.setattr(Folder, "publish_text", original_publish_text)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Folder, "publish_text", fail_once)

    return inject_failure


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
