"""Tests for the warehouse catalog, constraints, load idempotency and crash recovery."""

from decimal import Decimal
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from panelflow.operators.panel import pair_flows, read_panel_facts
from panelflow.queries.warehouse import read_warehouse
from panelflow.runtime import get_shared_folder
from panelflow.schema import (
    DIM_COUNTRY,
    DIM_TIME,
    FACT_FORECAST,
    FACT_INDICATOR,
    FACT_MIGRATION,
    STAGED_INDICATOR,
    STAGED_MIGRATION,
    TABLES,
)
from panelflow.sources.tables import TableFolder, create_literal_df
from panelflow.study import Study
from panelflow.warehouse import loading, star
from panelflow.warehouse.catalog import NotAQuery
from panelflow.warehouse.constraints import (
    ConstraintViolation,
    conform_to_schema,
    flag_violations,
    require_valid,
)
from panelflow.warehouse.store import Warehouse
from tests.helpers import (
    SimulatedCrash,
    day,
    get_file_mtimes,
    make_archive,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    inject_crash,
)

VALID_ROW = (1, 1, 1, 1, 1, 100, False, None)


@pytest.fixture(scope="module")
def dimensions(spark):
    countries_df = star.build_country_dimension(star.build_eu_members(spark))
    return {DIM_COUNTRY: countries_df, **star.build_static_dimensions(spark)}


@pytest.fixture
def warehouse(spark, tmp_path, dimensions):
    return (
        Warehouse(spark, str(tmp_path / "it's a warehouse")).create().load(dimensions)
    )


def make_table(spark, table, *rows):
    return create_literal_df(spark, rows, table.ddl)


def test_net_balance_view_sums_sources_while_panel_pairs_them(spark, warehouse):
    flows_by_time_id = {
        1: [(1, 100)],
        2: [(1, None), (2, 40)],
        3: [(1, None)],
        4: [(1, 100), (1, 10), (2, 40)],
    }
    facts = [
        (
            10 * time_id + source_id,
            1,
            time_id,
            flow_type_id,
            source_id,
            count,
            False,
            None,
        )
        for time_id, flows in flows_by_time_id.items()
        for source_id, (flow_type_id, count) in enumerate(flows, 1)
    ]
    balance_sql = "SELECT time_id, inflow, outflow, net FROM v_net_balance WHERE country_id = :country"
    assert warehouse.sql(balance_sql, country=1).isEmpty()
    warehouse.replace(FACT_MIGRATION, make_table(spark, FACT_MIGRATION, *facts[:1]))
    assert warehouse.sql(balance_sql, country=1).count() == 1
    warehouse.append(FACT_MIGRATION, make_table(spark, FACT_MIGRATION, *facts[1:]))

    assert collect_sorted_rows(warehouse.sql(balance_sql, country=1)) == [
        (1, 100, 0, 100),
        (2, 0, 40, -40),
        (3, None, 0, None),
        (4, 110, 40, 70),
    ]
    assert collect_sorted_rows(pair_flows(read_panel_facts(warehouse))) == [
        ("AT", 2009, None, 40, None),
        ("AT", 2011, 10, 40, -30),
        ("AT", 2011, 100, 40, 60),
    ]


def test_rejects_write_statements_without_side_effects(spark, warehouse):
    warehouse.replace(FACT_MIGRATION, make_table(spark, FACT_MIGRATION, VALID_ROW))
    mtimes_before = get_file_mtimes(warehouse.folder.path)
    for statement in (
        "INSERT INTO fact_migration SELECT * FROM fact_migration",
        "INSERT OVERWRITE fact_migration VALUES (2, 1, 1, 1, 1, 5, false, NULL)",
        "WITH old AS (SELECT * FROM fact_migration) INSERT INTO fact_migration SELECT * FROM old",
        "FROM dim_time INSERT INTO dim_time SELECT *",
        f'INSERT OVERWRITE DIRECTORY "{warehouse.folder.path}" USING parquet SELECT 1',
        "DROP TABLE fact_migration",
        "ALTER TABLE fact_migration RENAME TO other",
        "TRUNCATE TABLE fact_migration",
        "CREATE TABLE other USING parquet AS SELECT 1",
        "EXECUTE IMMEDIATE 'DROP TABLE fact_migration'",
        "SELECT 1); DROP TABLE fact_migration; (SELECT 1",
    ):
        pytest.raises(NotAQuery, warehouse.sql, statement)
    assert get_file_mtimes(warehouse.folder.path) == mtimes_before
    assert collect_sorted_rows(
        warehouse.sql("WITH f AS (TABLE fact_migration) SELECT * FROM f; ")
    ) == [VALID_ROW]
    assert (
        warehouse.sql("SELECT year FROM dim_time ORDER BY 1 DESC -- last").first().year
        == 2024
    )
    assert warehouse.sql("DESCRIBE dim_time").count() == 4


def test_querying_table_folder_writes_no_data(spark, small_tables):
    scratch_dir = urlparse(get_shared_folder(spark)).path
    mtimes_before = get_file_mtimes(scratch_dir)
    assert not read_warehouse(spark, small_tables).isEmpty()
    assert get_file_mtimes(scratch_dir).keys() <= mtimes_before.keys()


def test_repeated_create_preserves_rows_and_picks_up_external_writes(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.folder.path, database="never_registered")
    other_writer.replace(FACT_MIGRATION, make_table(spark, FACT_MIGRATION, VALID_ROW))
    tables = warehouse.create().base_tables()
    assert list(tables) == sorted(table.name for table in TABLES)
    assert collect_sorted_rows(tables["fact_migration"]) == [VALID_ROW]
    assert tables["dim_country"].count() == 27


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        ((1, 1, 2, 1, 1, 5, False, None), "duplicate:primary_key"),
        ((2, 1, 1, 1, 1, 5, False, None), "duplicate:natural_key"),
        ((2, 99, 1, 1, 1, 5, False, None), "orphan:country_id"),
        ((2, 1, None, 1, 1, 5, False, None), "not_null:time_id"),
        ((2, 1, 2, 1, 1, 5, False, "x" * 21), "max_length:quality_flag"),
    ],
)
def test_constraint_violation_reports_reason(spark, dimensions, row, reason):
    with pytest.raises(ConstraintViolation, match=rf"^fact_migration {reason} \(1\)$"):
        require_valid(
            {FACT_MIGRATION: make_table(spark, FACT_MIGRATION, VALID_ROW, row)},
            dimensions.get,
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_detects_orphans_with_and_without_broadcast_join(
    spark, dimensions, broadcast_limit
):
    facts_df = make_table(
        spark, FACT_MIGRATION, *((1, c, *VALID_ROW[2:]) for c in (1, 99, 99, None))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert collect_sorted_rows(
            flag_violations(facts_df, FACT_MIGRATION, dimensions.get), "reason"
        ) == [
            (None,),
            ("not_null:country_id",),
            ("orphan:country_id",),
            ("orphan:country_id",),
        ]


def test_defaults_apply_only_to_omitted_columns(spark):
    omitted_df = conform_to_schema(
        create_literal_df(spark, [(7,)], "migrants int"), FACT_MIGRATION
    )
    explicit_null_df = conform_to_schema(
        create_literal_df(spark, [(None,)], "is_interpolated boolean"), FACT_MIGRATION
    )
    assert collect_sorted_rows(omitted_df) == [
        (None, None, None, None, None, 7, False, None)
    ]
    assert collect_sorted_rows(explicit_null_df) == [(None,) * 8]
    assert conform_to_schema(omitted_df, FACT_FORECAST).first().created_at is not None


def test_batch_loads_are_atomic_and_idempotent(spark, warehouse):
    def make_staged_row(row_id, batch_id, flag=None):
        return (row_id, 1, row_id, 1, 1, 5, False, flag, batch_id, day(1), day(1))

    rows = (
        make_staged_row(1, 1),
        make_staged_row(1, 1),
        make_staged_row(2, 1),
        make_staged_row(3, 2),
        make_staged_row(4, 2, "x" * 21),
    )
    staged_df = make_table(spark, STAGED_MIGRATION, *rows)
    first_run_df = loading.append_batches(warehouse, FACT_MIGRATION, staged_df)
    rerun_df = loading.append_batches(warehouse, FACT_MIGRATION, staged_df)
    assert collect_sorted_rows(first_run_df) == [(1, 2, 0, 2), (2, 2, 1, 0)]
    assert collect_sorted_rows(rerun_df, "loaded") == [(0,), (0,)]
    assert collect_sorted_rows(warehouse.read(FACT_MIGRATION), "migration_id") == [
        (1,),
        (2,),
    ]


def test_upsert_ignores_late_arriving_older_revision(spark, warehouse):
    def make_revision(time_id, value, revised_day, received_day):
        return (
            0,
            1,
            time_id,
            1,
            3,
            value,
            False,
            None,
            1,
            day(revised_day),
            day(received_day),
        )

    existing_row = (40, 1, 1, 1, 3, Decimal(1), True, "p")
    warehouse.replace(FACT_INDICATOR, make_table(spark, FACT_INDICATOR, existing_row))
    newer_revisions = [
        make_revision(1, 5.125, 5, 5),
        make_revision(2, 7.0, 5, 5),
        make_revision(3, None, 5, 5),
    ]
    for batch in (newer_revisions, newer_revisions, [make_revision(1, 9.0, 2, 20)]):
        staged_df = make_table(spark, STAGED_INDICATOR, *batch)
        loading.upsert_revisions(warehouse, FACT_INDICATOR, staged_df)
        assert collect_sorted_rows(warehouse.read(FACT_INDICATOR)) == [
            (40, 1, 1, 1, 3, Decimal("5.12"), False, None),
            (41, 1, 2, 1, 3, Decimal("7.00"), False, None),
        ]
    quarantined_df = warehouse.quarantine("fact_indicator_revisions").read()
    assert collect_sorted_rows(quarantined_df, "time_id", "reason") == [
        (3, "not_null:value")
    ]


def test_failed_merge_leaves_fact_table_unchanged_and_can_be_retried(spark, warehouse):
    warehouse.replace(FACT_MIGRATION, make_table(spark, FACT_MIGRATION, VALID_ROW))
    release = make_archive(
        spark, ("migr_imm1ctz", "geo\t2008\t2009\t2010", [f"AT\t2 p\t:\t3 {'x' * 21}"])
    )
    with inject_crash(Warehouse, "revise"), pytest.raises(SimulatedCrash):
        loading.merge_release(warehouse, FACT_MIGRATION, release)
    assert collect_sorted_rows(warehouse.read(FACT_MIGRATION)) == [VALID_ROW]

    for actions in (("updated", "inserted"), ("unchanged", "unchanged")):
        assert collect_sorted_rows(
            loading.merge_release(warehouse, FACT_MIGRATION, release)
        ) == [
            (1, 1, 1, 1, 1, 2, False, "p", actions[0]),
            (2, 1, 2, 1, 1, 2, True, None, actions[1]),
        ]
    assert warehouse.quarantine("fact_migration_releases").read().count() == 1


def test_merge_with_different_year_range_preserves_time_ids_and_adds_new_ones(
    spark, warehouse
):
    release = make_archive(
        spark, ("migr_emi1ctz", "geo\t2023\t2024\t2025", ["AT\t3\t4\t5"])
    )
    study = Study(first_year=2024, last_year=2025)
    loading.merge_release(warehouse, FACT_MIGRATION, release, study)
    yearly_df = warehouse.sql(
        "SELECT year, migrants FROM fact_migration JOIN dim_time USING (time_id)"
    )
    assert collect_sorted_rows(yearly_df) == [(2024, 4), (2025, 5)]


def test_publish_forecasts_overwrites_table_only_when_input_is_valid(spark, warehouse):
    def publish(*rows):
        schema = (
            "code string, country_id long, flow_type_id long, year int, method string"
        )
        forecasts_df = create_literal_df(spark, rows, f"{schema}, value double")
        loading.publish_forecasts(warehouse, forecasts_df, created_at=day(9))

    publish(("AT", 1, 1, 2031, "holt", 1.0))
    for _ in range(2):
        publish(("BE", 2, 1, 2025, "arima", 2.0), ("AT", 1, 2, 2025, "holt", 3.0))
    with pytest.raises(ConstraintViolation, match="orphan:flow_type_id"):
        publish(("AT", 1, 9, 2025, "holt", 1.0))

    assert collect_sorted_rows(warehouse.read(FACT_FORECAST)) == [
        (1, 1, 18, 2, Decimal(3), "holt", day(9)),
        (2, 2, 18, 1, Decimal(2), "arima", day(9)),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_TIME), "year") == [
        (y,) for y in (*range(2008, 2030), 2031)
    ]


def files_to_read(df, column, value):
    """Return the input files that Parquet min/max statistics cannot prune for the given value."""

    def may_contain_value(file):
        footer = pq.read_metadata(unquote(urlparse(file).path))
        stats = footer.row_group(0).column(footer.schema.names.index(column)).statistics
        return stats.min <= value <= stats.max

    return set(filter(may_contain_value, df.inputFiles()))


def test_lookups_skip_files_after_load_and_single_partition_merge(
    spark, medium_tables, warehouse
):
    facts_df = TableFolder(spark, medium_tables).read(FACT_MIGRATION)
    incoming_df = make_table(spark, FACT_MIGRATION, (None, 1, 99, 1, 1, 5, False, None))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        loaded_df = warehouse.replace(FACT_MIGRATION, facts_df)
        loading.merge_into(warehouse, FACT_MIGRATION, incoming_df)
    merged_df = warehouse.sql("SELECT * FROM fact_migration")
    assert (
        collect_sorted_rows(loaded_df)
        == collect_sorted_rows(facts_df)
        == collect_sorted_rows(merged_df.filter("time_id <> 99"))
    )
    assert (
        collect_sorted_rows(warehouse.read(FACT_MIGRATION))
        == collect_sorted_rows(merged_df)
        != collect_sorted_rows(facts_df)
    )

    for df in (loaded_df, merged_df):
        for column, value in (("country_id", 1), ("flow_type_id", 3), ("source_id", 2)):
            assert 0 < len(files_to_read(df, column, value)) < len(df.inputFiles()) / 2
    partition_files = files_to_read(loaded_df, "flow_type_id", 1) & files_to_read(
        loaded_df, "source_id", 1
    )
    assert set(loaded_df.inputFiles()) - set(merged_df.inputFiles()) == partition_files
    assert (
        get_physical_plan(
            loading.merge_facts(loaded_df, incoming_df, FACT_MIGRATION)
        ).count("Join")
        == 1
    )


def test_merge_with_check_keys_rejects_unknown_foreign_key_before_writing(
    spark, warehouse
):
    incoming_df = make_table(spark, FACT_MIGRATION, (None, 1, 1, 1, 99, 5, False, None))
    with pytest.raises(ConstraintViolation, match="orphan:source_id"):
        loading.merge_into(warehouse, FACT_MIGRATION, incoming_df, check_keys=True)
    assert warehouse.read(FACT_MIGRATION).isEmpty()
