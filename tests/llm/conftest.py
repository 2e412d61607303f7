import duckdb
import pytest
from tokenizers import Tokenizer

from gridcarbon.llm.encoding import resolve_tokenizer_path
from gridcarbon.llm.queries import BPE_FILE
from gridcarbon.operators import joins


@pytest.fixture(scope="session")
def bpe_path():
    return resolve_tokenizer_path(BPE_FILE)


@pytest.fixture(scope="session")
def encode(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_sql(medium_data):
    """Yield a function that runs DuckDB SQL against the sample tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_data}/{name}.parquet'"
            )
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every lookup onto the non-broadcast join path."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
