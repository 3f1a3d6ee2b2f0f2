import pytest

from holdfast.llm import frames


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins used for large tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
