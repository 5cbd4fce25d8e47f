import pytest

from crestline.llm import prefix_filter, set_join


@pytest.fixture
def as_if_huge(spark, as_if_large, monkeypatch):
    """Force skewed-group splitting and shuffle joins instead of broadcasts on small inputs."""
    monkeypatch.setattr(set_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(set_join, "BLOCK_TOKENS", 2048)
    monkeypatch.setattr(prefix_filter, "PIECE_SETS", 6)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(autouse=True)
def forget_cached_tables(request):
    yield
    if "spark" in request.fixturenames:
        request.node.funcargs["spark"].catalog.clearCache()
