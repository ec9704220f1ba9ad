import pytest

from tests.llm.corpus import make_edge_case_documents
from tests.support import settings


@pytest.fixture(scope="session")
def small(data_root):
    """Path to the 1,000-document dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root):
    """Path to the 10,000-document dataset, which is large enough to evaluate a classifier."""
    return str(data_root / "sf0.1")


@pytest.fixture(params=["odd", "empty"])
def edge_rows(request):
    return make_edge_case_documents() if request.param == "odd" else []


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so the operators use the same join strategies as on large datasets."""
    with settings(
        spark,
        {
            "spark.kerbline.maxBroadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
