"""End-to-end pipeline tests from files to gold, with a Parquet or database source."""

from __future__ import annotations

import pytest
from lotledger.plans.dimensions import INCREMENTAL
from lotledger.queries.snapshot import Snapshot
from tests.support import (
    get_snapshot_folder,
)


def test_scratch_warehouses_share_one_database(spark):
    snapshot = Snapshot(spark, get_snapshot_folder("sf0.001"))
    first_parts, second_parts = (
        snapshot.warehouse().fact.name.split(".") for _ in range(2)
    )
    assert first_parts[0] == second_parts[0] and first_parts[1] != second_parts[1]
