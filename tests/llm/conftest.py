import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder with the tokenizer files"
    )


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins and treat every repeated join key as skewed, to simulate large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("sparkmart.operators.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("sparkmart.operators.joins.ROWS_PER_TASK", 2)
