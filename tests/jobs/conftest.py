import pytest

from tests.jobs.datasets import Dataset


@pytest.fixture(scope="session")
def usual(data_root):
    return Dataset.at(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root, tmp_path_factory):
    return Dataset.at(data_root / "sf0.001").made_odd(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(data_root, tmp_path_factory):
    return Dataset.at(data_root / "sf0.001").emptied(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual", "odd", "empty"])
def data(request):
    return request.getfixturevalue(request.param)
