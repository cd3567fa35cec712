from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hourglass.config import BreakageConfig
from hourglass.plans import jobs
from hourglass.plans.models import Models
from hourglass.session import build_session
from hourglass.sources.raw import RAW_LESSONS_SCHEMA, RAW_PAYMENTS_SCHEMA, RAW_STUDENTS_SCHEMA, RawTables


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="hourglass-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourglass-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "models")


@pytest.fixture(scope="session")
def shared_models(spark):
    """One materialised model graph per source folder, reused across tests."""
    cache: dict[str, Models] = {}
    original = jobs._models

    def models_for(spark_, source_dir):
        if source_dir not in cache:
            cache[source_dir] = original(spark_, source_dir)
        return cache[source_dir]

    jobs._models = models_for
    yield models_for
    jobs._models = original


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def make_models(spark, work_dir, students=(), payments=(), lessons=(), cfg: BreakageConfig | None = None) -> Models:
    """Models over small hand-written raw tables."""
    raw = RawTables(
        students=spark.createDataFrame(list(students), RAW_STUDENTS_SCHEMA),
        payments=spark.createDataFrame(list(payments), RAW_PAYMENTS_SCHEMA),
        lessons=spark.createDataFrame(list(lessons), RAW_LESSONS_SCHEMA),
    )
    return Models(spark, raw, cfg or BreakageConfig(), work_dir=work_dir)


def student(sid: int, country: str = "ES", channel: str = "Paid", persona: str = "relocator") -> tuple:
    return (sid, ts("2025-01-01 00:00:00"), country, channel, persona, "english")
