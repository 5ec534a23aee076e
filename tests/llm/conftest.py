import pyarrow.parquet as pq
import pytest

from panelflow.llm.packets import Buckets
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_docs


@pytest.fixture
def two_hops(monkeypatch):
    """Lower the fan-out to force the multi-stage shuffle used for very large bucket counts."""
    monkeypatch.setattr(Buckets.__new__, "__defaults__", (3,))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_docs(spark, EDGE_CASE_ROWS, CONFLICTING_COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])


@pytest.fixture(scope="session")
def sample_rows(small_tables):
    """Return the (doc_id, text) rows of the smallest sample corpus."""
    table = pq.read_table(f"{small_tables}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
