import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def given_docs(data_dir: str) -> list[tuple[int, str]]:
    """Return (doc_id, text) tuples from the input documents table."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
