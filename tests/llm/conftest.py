"""Input fixtures shared by the LLM operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import edge_case_documents, rows_with_edge_case_ids


@pytest.fixture(params=["odd texts", "odd ids", "empty"])
def rows(request):
    """Parametrize over the small corpora; the edge-case texts use the large-data code paths."""
    if request.param == "odd texts":
        request.getfixturevalue("as_if_large")
        return edge_case_documents()
    return rows_with_edge_case_ids() if request.param == "odd ids" else []


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads columns of a sample table as tuples."""

    def read_rows(table, *columns):
        arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    return read_rows
