from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_data_dir(data_dir) -> str:
    return os.path.join(os.path.dirname(data_dir), "sf0.001")
