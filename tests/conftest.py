import os

import pytest

from shoplytics.session import local_session

SHOP_TABLES = ["shop_categories", "shop_products", "shop_users", "shop_sessions",
               "shop_transactions", "raw_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("shoplytics-tests", cores="8", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(data_root(), request.param)
