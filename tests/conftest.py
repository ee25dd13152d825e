"""Shared Spark session and dataset fixtures."""

import pytest

from sparkmart.session import get_session
from tests import samples
from tests.frames import NO_COALESCE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = get_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones would."""
    configure(NO_COALESCE_SETTINGS)


@pytest.fixture
def crash_once(monkeypatch):
    """Patch a method to raise ``InterruptedError`` on its next call. It runs first only if ``after_call`` is set."""

    def inject_failure(owner: type, name: str, after_call: bool = False) -> None:
        original_method = getattr(owner, name)

        def crash(*args, **kwargs):
            monkeypatch.setattr(owner, name, original_method)
            if after_call:
                original_method(*args, **kwargs)
            raise InterruptedError

        monkeypatch.setattr(owner, name, crash)

    return inject_failure


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(samples.sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(samples.sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(samples.make_edge_case_tables(), [])
    )
