"""Fixtures shared by the corpus operator tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(shop_dir) -> str:
    """Return a directory of 1,000 documents with labels, benchmark items, pages and embeddings."""
    return shop_dir
