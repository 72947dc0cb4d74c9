import pytest

from offerloom.functions import joins
from tests.llm.corpus import make_long_text
from tests.support import session_settings


@pytest.fixture(scope="session")
def long_text():
    return make_long_text()


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: once with the default settings and once with broadcast joins disabled."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
