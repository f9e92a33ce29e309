import pytest

from courtlog.llm.deploy import to_executors
from courtlog.llm.scratch import Scratch


@pytest.fixture(autouse=True)
def _package_on_executors(spark):
    to_executors(spark)


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "tests")
