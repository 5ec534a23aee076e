"""Tests that operators over all published series shuffle raw lines once, with bounded task size."""

import pytest

from panelflow.operators import revisions
from tests.helpers import make_archive, get_physical_plan, collect_sorted_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("panelflow.operators.series._LINES_PER_TASK", 10, raising=False)


def make_releases(spark, *bodies):
    return make_archive(
        spark, *(("migr_imm1ctz", "geo,sex\t2008", body) for body in bodies)
    )


def test_reconcile_breakdowns_uses_single_shuffle(spark):
    result_df = revisions.reconcile_breakdowns(
        make_releases(spark, ["AT,T\t9", "AT,M\t4", "AT,F\t3"])
    )
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(result_df, "series", "gap", "status") == [
        ("geo=AT,sex=T", 2, "unbalanced")
    ]


def test_skewed_series_family_is_repartitioned_and_reconciled_correctly(
    spark, small_tasks
):
    lines = [
        *(f"AT,T\t{n}" for n in range(50)),
        "AT,M\t40",
        "AT,F\t9",
        "PL,T\t3",
        "PL,F\t1",
    ]
    result_df = revisions.reconcile_breakdowns(make_releases(spark, lines))
    assert "RoundRobinPartitioning" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df, "total", "status") == [
        (3, "incomplete"),
        (49, "balanced"),
    ]


def test_revision_history_numbers_versions_with_single_shuffle(spark):
    result_df = revisions.revision_history(
        make_releases(spark, ["AT,T\t1"], ["AT,T\t1"], ["AT,T\t4"])
    )
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(result_df, "version", "file_id", "change") == [
        (1, 1, None),
        (2, 3, 3),
    ]
