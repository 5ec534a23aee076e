"""Tests that compare query results on a small synthetic dataset with hand-computed values."""

from decimal import Decimal
from functools import partial

import pytest

from panelflow import schema
from panelflow.queries import analysis, forecasts, ingest, warehouse
from panelflow.runtime import run_concurrently
from panelflow.sources.tables import create_literal_df
from panelflow.study import Study
from panelflow.warehouse import star
from tests.helpers import day, make_archive, collect_sorted_rows

FILES = [
    (
        "migr_imm1ctz",
        "citizen,geo\t2022\t2023",
        [
            "TOTAL,AT\t10\t20",
            "FOREIGN,AT\t7\t9",
            "NATIVE,AT\t3\t:",
            "BE,AT\t4\t6",
            "CY,AT\t5\t:",
            "TOTAL,NO\t1\t1",
            "stray text",
        ],
    ),
    (
        "migr_imm1ctz",
        "geo,citizen\t2022\t2023",
        ["AT,TOTAL\t11\t20", "AT,TOTAL\t12\t20"],
    ),
    ("migr_emi1ctz", "citizen,geo\t2023", ["BE,AT\t2", "AT,AT\t1"]),
    ("demo_gind", "geo\t2008\t2009\t2010", ["AT\t1000\t:\t1000.25 p", "BE\t7\t:\t:"]),
    (
        "migr_emi1ctz",
        "geo\t" + "\t".join(map(str, range(2008, 2016))),
        ["CY" + "\t5" * 7 + "\t8"],
    ),
]

# Each country has a population of 1,000 in 2008, so its flow counts equal its rates per 1,000.
FLOWS = {1: (10, 5), 2: (20, 5), 3: (30, 5)}
INDICATORS = {1: (1000, 100, 9), 2: (1000, 300, 6), 3: (1000, 200, 3)}
BATCH_METADATA = (1, day(1), day(1))
ROWS = {
    schema.DIM_COUNTRY: [
        (1, "Austria", "AT", None, None),
        (2, "Belgium", "BE", None, None),
        (3, "Cyprus", "CY", "south", None),
    ],
    schema.FACT_MIGRATION: [
        *(
            (
                10 * country_id + flow_type_id,
                country_id,
                1,
                flow_type_id,
                flow_type_id,
                count,
                count == 30,
                None,
            )
            for country_id, counts in FLOWS.items()
            for flow_type_id, count in enumerate(counts, 1)
        ),
        (90, 1, 2, 1, 1, None, True, "c"),
    ],
    schema.FACT_INDICATOR: [
        (
            10 * country_id + indicator_id,
            country_id,
            1,
            indicator_id,
            indicator_id + 2,
            Decimal(value),
            False,
            None,
        )
        for country_id, values in INDICATORS.items()
        for indicator_id, value in enumerate(values, 1)
    ],
    schema.FACT_FORECAST: [
        (1, 1, 18, 1, Decimal(1), "holt", day(1)),
        (2, 1, 18, 1, Decimal(30), "arima", day(1)),
        (3, 1, 18, 1, Decimal(20), "random_forest", day(1)),
        (4, 1, 18, 2, Decimal(8), "holt", day(1)),
        (5, 2, 18, 1, Decimal(50), "holt", day(1)),
        (6, 2, 18, 1, Decimal(0), "random_forest", day(1)),
    ],
    schema.STAGED_MIGRATION: [
        (11, 1, 3, 1, 1, 5, False, None, *BATCH_METADATA),
        *[(None, 9, 1, 1, 1, 5, None, "x" * 21, *BATCH_METADATA)] * 2,
    ],
    schema.STAGED_INDICATOR: [
        (70, 2, 1, 1, 3, float("nan"), False, None, *BATCH_METADATA)
    ],
}

EXPECTED = {
    ingest.ingest_funnel: (
        "file_id <= 3",
        [
            (1, "migr_imm1ctz", 8, 1, 1, 4, 1, 1, False),
            (2, "migr_imm1ctz", 2, 0, 0, 0, 0, 2, False),
            (3, "migr_emi1ctz", 2, 0, 0, 2, 0, 0, False),
        ],
    ),
    ingest.dimension_members: (
        "dataset = 'migr_imm1ctz' AND member IN ('AT', 'NO', 'TOTAL')",
        [
            ("migr_imm1ctz", "citizen", "TOTAL", 4, 2),
            ("migr_imm1ctz", "geo", "AT", 7, 2),
            ("migr_imm1ctz", "geo", "NO", 1, 1),
        ],
    ),
    ingest.repeated_observations: (
        "true",
        [
            ("immigration", "AT", 2022, 3, 2, 3, 10, 12, True),
            ("immigration", "AT", 2023, 3, 2, 1, 20, 20, False),
        ],
    ),
    ingest.balance_by_citizenship: (
        "true",
        [
            ("AT", "AT", 2023, None, 1, -1),
            ("AT", "BE", 2022, 4, None, 4),
            ("AT", "BE", 2023, 6, 2, 4),
            ("AT", "CY", 2022, 5, None, 5),
            ("AT", "CY", 2023, None, None, None),
        ],
    ),
    ingest.top_citizenships: (
        "true",
        [("AT", 1, "CY", 5, 3), ("AT", 2, "BE", 4, 3), ("AT", 3, "AT", -1, 3)],
    ),
    ingest.revision_history: (
        "series = 'citizen=TOTAL,geo=AT'",
        [
            (
                "migr_imm1ctz",
                "citizen=TOTAL,geo=AT",
                2022,
                1,
                10,
                None,
                1,
                day(1),
                day(2),
                None,
            ),
            (
                "migr_imm1ctz",
                "citizen=TOTAL,geo=AT",
                2022,
                2,
                12,
                None,
                2,
                day(2),
                None,
                2,
            ),
            (
                "migr_imm1ctz",
                "citizen=TOTAL,geo=AT",
                2023,
                1,
                20,
                None,
                1,
                day(1),
                None,
                None,
            ),
        ],
    ),
    ingest.reconcile_breakdowns: (
        "true",
        [
            (
                "migr_imm1ctz",
                "citizen=TOTAL,geo=AT",
                2022,
                "citizen",
                12,
                2,
                10,
                2,
                "unbalanced",
            ),
            (
                "migr_imm1ctz",
                "citizen=TOTAL,geo=AT",
                2023,
                "citizen",
                20,
                1,
                9,
                11,
                "incomplete",
            ),
        ],
    ),
    warehouse.check_unique: (
        "true",
        [
            ("fact_indicator", "natural", "2|1|1|3", 1, 1),
            ("fact_migration", "natural", "9|1|1|1", 0, 2),
            ("fact_migration", "primary", "11", 1, 1),
        ],
    ),
    warehouse.check_foreign_keys: ("true", [("staged_migration", "country_id", 9, 2)]),
    warehouse.check_columns: (
        "violations > 0",
        [
            ("staged_indicator", "value", "range", 1, 1),
            ("staged_migration", "is_interpolated", "not_null", 2, 3),
            ("staged_migration", "migration_id", "not_null", 2, 3),
            ("staged_migration", "quality_flag", "max_length", 2, 3),
        ],
    ),
    warehouse.interpolated_share: (
        "measure = 'immigration'",
        [
            ("fact_migration", "immigration", 2008, 3, 1, 0, 50),
            ("fact_migration", "immigration", 2009, 1, 1, 1, None),
        ],
    ),
    warehouse.merge_indicator_release: (
        "indicator_id = 1",
        [
            (11, 1, 1, 1, 3, 1000, False, None, "unchanged"),
            (21, 2, 1, 1, 3, 7, False, None, "updated"),
            (31, 3, 1, 1, 3, 1000, False, None, "untouched"),
            (34, 1, 2, 1, 3, Decimal("1000.12"), True, None, "inserted"),
            (35, 1, 3, 1, 3, Decimal("1000.25"), False, "p", "inserted"),
            (36, 2, 2, 1, 3, 7, True, None, "inserted"),
            (37, 2, 3, 1, 3, 7, True, None, "inserted"),
        ],
    ),
    analysis.panel_dropouts: ("true", [("AT", 2009, 1, 0, 0, 0, 0, 0)]),
    analysis.regional_trends: (
        "true",
        [("south", 2008, 1, 30, 5, 25, 25), ("unknown", 2008, 2, 30, 10, 20, 10)],
    ),
    analysis.correlation_matrix: (
        "x = 'net_per_1000'",
        [
            ("net_per_1000", "gdp", 3, pytest.approx(0.5)),
            ("net_per_1000", "inflow_per_1000", 3, pytest.approx(1)),
            ("net_per_1000", "net_per_1000", 3, 1),
            ("net_per_1000", "outflow_per_1000", 3, None),
            ("net_per_1000", "unemployment", 3, pytest.approx(-1)),
        ],
    ),
    analysis.approx_rate_quantiles: (
        "true",
        [
            (2008, "inflow_per_1000", 3, 10, 10, 20, 30, 30),
            (2008, "net_per_1000", 3, 5, 5, 15, 25, 25),
            (2008, "outflow_per_1000", 3, 5, 5, 5, 5, 5),
        ],
    ),
    forecasts.forecast_method_gap: (
        "true",
        [
            (1, 18, 1, "arima", 30, 20, 10, 50),
            (1, 18, 2, "holt", 8, None, None, None),
            (2, 18, 1, "holt", 50, 0, 50, None),
        ],
    ),
    forecasts.outlook_totals: ("true", [(2025, "series", 1, 30, 8, 22)]),
    # Every method forecasts the constant 5, giving an error of 3 in one of the three years.
    forecasts.compare_methods: (
        "true",
        [("CY", "emigration", *[pytest.approx(3**0.5)] * 3, None, "naive")],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, (files_df, lines_df) = tmp_path_factory.mktemp("worked"), make_archive(
        spark, *FILES
    )
    dfs_by_table = star.build_static_dimensions(spark, Study(last_year=2025))
    dfs_by_table |= {
        table: create_literal_df(spark, rows, table.ddl) for table, rows in ROWS.items()
    }
    dfs_by_name = {table.name: df for table, df in dfs_by_table.items()}
    dfs_by_name |= {
        "stat_files": files_df,
        "stat_lines": lines_df.union(lines_df.limit(1)),
    }
    dfs_by_path = {
        f"{folder}/{name}.parquet": df.coalesce(1) for name, df in dfs_by_name.items()
    }
    run_concurrently(
        spark, [partial(df.write.parquet, path) for path, df in dfs_by_path.items()]
    )
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, tables, query):
    condition, expected = EXPECTED[query]
    assert collect_sorted_rows(query(spark, tables).filter(condition)) == expected
