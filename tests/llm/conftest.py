import pytest

from demarc.operators import joins
from demarc.workspace import setting


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with default settings, then with size-based broadcast joins disabled to simulate a large corpus."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
