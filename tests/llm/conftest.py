import pytest

from brickwork.session import ensure_workers_import


@pytest.fixture(autouse=True)
def workers(spark):
    ensure_workers_import(spark)
