"""Tests for importing tables from a legacy store."""

from dataclasses import replace

import pytest

from pulsemart.plans.store_import import MartTable, LegacyStore, import_store
from pulsemart.schemas import MART_MEASURES, SchemaMismatch
from pulsemart.sources.logs import LogPaths
from tests.compare import sorted_rows

USER_COLUMNS_SQL = (
    "7 user_id, CAST(NULL AS TIMESTAMP) time, 1Y gender, 30S age, 'iOS' os, '' source"
)
MEASURE_COLUMNS_SQL = ", ".join(f"1.5F {name}" for name in MART_MEASURES)
OLD_STORE = LegacyStore(
    feed=f"(SELECT {USER_COLUMNS_SQL}, 'view' action FROM range(2))",
    messages=f"(SELECT {USER_COLUMNS_SQL}, id addressee FROM range(3))",
    mart=f"(SELECT DATE '2024-01-08' event_date, 'os' dimension, 'iOS' dimension_value, {MEASURE_COLUMNS_SQL})",
    columns={"receiver_id": "addressee"},
)


def test_import_is_idempotent(spark, tmp_path):
    targets = LogPaths.under(str(tmp_path)), MartTable(f"{tmp_path}/mart", "orc")
    first_result, second_result = (
        sorted_rows(import_store(spark, OLD_STORE, *targets)) for _ in range(2)
    )
    assert first_result == second_result and len(first_result) == 23
    assert ("feed_actions", "time", "time", 2, 2, 0) in first_result
    assert ("message_actions", "receiver_id", "addressee", 3, 0, 3) in first_result


@pytest.mark.parametrize(
    "fault", [{"columns": {}}, {"feed": OLD_STORE.feed.replace("30S", "30L")}]
)
def test_missing_column_or_wider_type_is_rejected_before_any_write(
    spark, tmp_path, fault
):
    targets = LogPaths.under(str(tmp_path)), MartTable(f"{tmp_path}/mart")
    with pytest.raises(SchemaMismatch):
        import_store(spark, replace(OLD_STORE, **fault), *targets)
    assert not any(tmp_path.iterdir())
