"""Fixture for a dataset small enough for brute-force reference implementations."""

import os

import pytest


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")
