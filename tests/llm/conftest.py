from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def samples(sample_data) -> Path:
    """Return the sample data directory containing 1,000 documents."""
    return sample_data / "sf0.01"
