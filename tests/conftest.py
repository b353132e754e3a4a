import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    campaign,
    customers,
    make_purchase,
    start_session,
    write_inputs,
)


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def thirteen(tmp_path_factory) -> str:
    """Write a 13-purchase dataset whose reports can be checked by hand. Campaign D has no sales."""
    purchases_by_customer = {
        "c1": [("A", 100), ("A", 50), ("B", 30), (None, 40)],
        "c2": [("B", 80), (None, 20), (None, 60), (None, 70)],
        "c3": [("A", 60), ("B", 90), ("C", 120)],
        "c4": [(None, 10)],
        "c5": [(None, 55)],
    }
    rows = [
        (customer, *item)
        for customer, items in purchases_by_customer.items()
        for item in items
    ]
    return write_inputs(
        tmp_path_factory.mktemp("thirteen"),
        purchases=[make_purchase(index, *row) for index, row in enumerate(rows)],
        customers=customers(*purchases_by_customer),
        campaigns=[
            campaign("A", "search", 1000),
            campaign("B", "social", 500),
            campaign("C", "search", 200),
            campaign("D", "email", 300),
        ],
    )
