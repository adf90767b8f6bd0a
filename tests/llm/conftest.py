import pytest

from tests.llm.corpora import MANY_TASKS_CONF
from tests.support import settings


@pytest.fixture
def many_tasks(spark):
    with settings(spark, MANY_TASKS_CONF):
        yield
