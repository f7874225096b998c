from __future__ import annotations

import os
from pathlib import Path

import pytest

from runledger.session import build_session
from tests.awkward_data import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        # Results must not depend on the session time zone, so use one with a DST transition during the logged runs.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("runledger-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path_factory, monkeypatch) -> Path:
    """Redirect staged data to an empty per-test directory and return its path."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr("runledger.scratch.shared_folder", lambda _: str(scratch_dir))
    return scratch_dir


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the provided datasets (``odd`` is optional), edge cases and empty tables."""
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(test_data_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        **(
            {"odd": str(test_data_dir / "odd")}
            if (test_data_dir / "odd").is_dir()
            else {}
        ),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }
