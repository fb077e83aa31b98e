"""Fixtures for the corpus operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_data_dir(data_dir):
    """Return the path to a dataset with enough held-out labels to measure accuracy."""
    return str(Path(data_dir).with_name("sf0.1"))
