"""Hypothesis settings and the sample corpus fixture."""

import pytest
from hypothesis import HealthCheck, settings

settings.register_profile(
    "corpus",
    max_examples=300,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Return the path to a sample export with 1,000 documents."""
    return str(samples / "sf0.01")
