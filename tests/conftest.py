"""Shared fixtures: a session-scoped SparkSession and an empty warehouse per test."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import unique_token
from tests.support import simulate_cluster, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{unique_token()}_"
    )


@pytest.fixture
def cluster(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session configured so that small inputs exercise the large-input code paths."""
    with simulate_cluster(spark):
        yield spark
