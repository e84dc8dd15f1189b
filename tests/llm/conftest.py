"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """Load the 1,000 sample documents as dictionaries."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
