import pytest


@pytest.fixture(autouse=True)
def planned_as_large(cluster_like):
    """Plan queries as if all tables were large for every test in this directory."""
