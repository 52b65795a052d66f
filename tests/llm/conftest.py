"""Shared tokenizer and sample document fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from lendframe.llm import jobs, vocabularies


@pytest.fixture(scope="session")
def tokenizer_file():
    return vocabularies.resolve_tokenizer_path(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
