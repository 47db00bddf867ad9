"""Fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the directory of tokenizer files."""

import pytest

from gridledger.llm.encoding import tokenizer_path
from gridledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture
def many_partitions(configure):
    """Spread even small shuffles across multiple partitions to simulate running on a cluster."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
