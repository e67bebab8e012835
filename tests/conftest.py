import os
from pathlib import Path

import pytest

from newsdesk.cluster import build_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task so that tests can inject one task failure.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose dates that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return sample_data.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    return sample_data.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def reordered_dir(odd_tables, tmp_path_factory) -> str:
    """Write the rows of ``odd_dir`` in reverse order, split across several files per table."""
    reversed_tables = {name: rows[::-1] for name, rows in odd_tables.items()}
    return sample_data.write_tables(
        tmp_path_factory.mktemp("reordered"), reversed_tables, n_files=3
    )


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory) -> str:
    """Write the saved model tables and leave all other tables empty."""
    tables = {name: [] for name in odd_tables} | sample_data.make_model_tables()
    return sample_data.write_tables(tmp_path_factory.mktemp("empty"), tables)
