"""DuckDB SQL equivalents of the queries in `panelflow.queries.warehouse`."""

from collections.abc import Iterable

from panelflow.queries.ingest_sql import INTERPOLATE_GAPS
from panelflow.schema import (
    FACT_INDICATOR,
    FACT_MIGRATION,
    FACTS,
    STAGING_TABLES,
    TABLES,
    Table,
)


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def _round_half_even_sql(value: str, decimals: int) -> str:
    """Build SQL that rounds a double half to even using integer arithmetic.

    The result is scaled by ``10 ** decimals``, or null if the value is out of range.
    """
    millionths = f"(TRY_CAST({value} AS DECIMAL(24, 6)) * 1000000)::HUGEINT"
    divisor = 10 ** (6 - decimals)
    magnitude = f"abs({millionths})"
    rounded = f"({magnitude} + {divisor // 2 - 1} + {magnitude} // {divisor} % 2) // {divisor}"
    return f"CASE WHEN abs({value}) < 1e16 THEN sign({value}) * ({rounded}) END"


def _to_count_sql(value: str) -> str:
    return f"({_round_half_even_sql(value, 0)})::BIGINT"


def _to_amount_sql(value: str) -> str:
    return (
        f"(({_round_half_even_sql(value, 2)})::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"
    )


def net_balance_sql(facts: str) -> str:
    """Build the net balance query for any table of migration facts."""
    return f"""
    SELECT *, inflow - outflow AS net FROM (
        SELECT country_id, time_id,
               sum(CASE name WHEN 'emigration' THEN 0 ELSE migrants END)::BIGINT AS inflow,
               sum(CASE name WHEN 'immigration' THEN 0 ELSE migrants END)::BIGINT AS outflow
        FROM {facts} JOIN dim_flow_type USING (flow_type_id)
        WHERE name IN ('immigration', 'emigration') GROUP BY country_id, time_id)
    """


def _validation_rules(fact: Table) -> list[tuple[str, str, str]]:
    required = [*fact.columns[:5], "is_interpolated"]
    limits = [("max_length", "quality_flag", "length(quality_flag) > 20")]
    if fact == FACT_INDICATOR:
        required.append("value")
        limits.append(("range", "value", "NOT isfinite(value) OR abs(value) >= 1e16"))
    return [("not_null", column, f"{column} IS NULL") for column in required] + limits


def foreign_keys_exist_sql(fact: Table) -> str:
    """Build a predicate that checks that each foreign key of a fact row exists in its dimension."""
    keys = {dimension.primary_key: dimension.name for dimension in fact.dimensions}
    return " AND ".join(
        f"{key} IN (SELECT {key} FROM {name})" for key, name in keys.items()
    )


def validation_outcome_sql(fact: Table) -> str:
    """Build an expression that returns the first rule a staged row violates, or ``accepted``."""
    cases = " ".join(
        f"WHEN {violation} THEN '{rule}'"
        for rule, _, violation in _validation_rules(fact)
    )
    return f"CASE {cases} WHEN {foreign_keys_exist_sql(fact)} THEN 'accepted' ELSE 'orphan' END"


CREATE_WAREHOUSE = _union_all(f"""SELECT '{table.name}' AS table_name,
        (SELECT count(*) FROM (DESCRIBE {table.name}))::INT AS column_count, count(*) AS row_count
        FROM {table.name}""" for table in TABLES)

BUILD_DIM_COUNTRY = """
SELECT row_number() OVER (ORDER BY code) AS country_id, name, code, region, accession_date
FROM (SELECT DISTINCT ON (code) * FROM dim_country
      ORDER BY code, name, region NULLS FIRST, accession_date NULLS FIRST)
"""


def _migration_rows_sql(countries_sql: str) -> str:
    return f"""
    SELECT country_id, (year - 2007)::BIGINT AS time_id, id::BIGINT AS flow_type_id,
           id::BIGINT AS source_id, {_to_count_sql("filled")} AS migrants, is_interpolated,
           flag AS quality_flag
    FROM ({INTERPOLATE_GAPS}) JOIN ({countries_sql}) USING (code)
    JOIN (VALUES ('immigration', 1), ('emigration', 2)) flows(measure, id) USING (measure)
    """


def _indicator_rows_sql(countries_sql: str) -> str:
    return f"""
    SELECT country_id, (year - 2007)::BIGINT AS time_id, id::BIGINT AS indicator_id,
           (id + 2)::BIGINT AS source_id, {_to_amount_sql("filled")} AS value, is_interpolated,
           flag AS quality_flag
    FROM ({INTERPOLATE_GAPS}) JOIN ({countries_sql}) USING (code)
    JOIN (VALUES ('population', 1), ('gdp', 2), ('unemployment', 3)) kinds(measure, id)
    USING (measure)
    """


BUILD_FACT_MIGRATION = f"""
SELECT row_number() OVER (ORDER BY flow_type_id, country_id, time_id) AS migration_id, *
FROM ({_migration_rows_sql(BUILD_DIM_COUNTRY)})
"""

BUILD_FACT_INDICATOR = f"""
SELECT row_number() OVER (ORDER BY indicator_id, country_id, time_id) AS indicator_fact_id, *
FROM ({_indicator_rows_sql(BUILD_DIM_COUNTRY)})
"""

INSERT_MISSING_PERIODS = """
SELECT time_id, year, quarter, month, false AS added FROM dim_time
UNION ALL
SELECT year - 2007, year::INT, NULL, NULL, true FROM range(2025, 2030) years(year)
WHERE year - 2007 NOT IN (SELECT time_id FROM dim_time)
"""

CHECK_UNIQUE = _union_all(
    f"""SELECT '{fact.name}' AS table_name, '{name}' AS key_name, key_value,
        count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS staged
        FROM (SELECT {key_expr} AS key_value, true AS is_stored FROM {fact.name}
              UNION ALL SELECT {key_expr}, false FROM {staging_table.name})
        WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1"""
    for fact, staging_table in STAGING_TABLES.items()
    for name, key in fact.unique_keys.items()
    for key_expr in [" || '|' || ".join(f"{column}::VARCHAR" for column in key)]
)

CHECK_FOREIGN_KEYS = _union_all(
    f"""SELECT '{table.name}' AS table_name, '{dimension.primary_key}' AS column_name,
        {dimension.primary_key} AS missing_id, count(*) AS row_count
        FROM {table.name} ANTI JOIN {dimension.name} USING ({dimension.primary_key})
        WHERE {dimension.primary_key} IS NOT NULL GROUP BY missing_id"""
    for table in (*STAGING_TABLES.values(), *FACTS)
    for dimension in table.dimensions
)

CHECK_COLUMNS = _union_all(
    f"""SELECT '{staging_table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count(*) FILTER ({violation}) AS violations, count(*) AS checked FROM {staging_table.name}"""
    for fact, staging_table in STAGING_TABLES.items()
    for rule, column, violation in _validation_rules(fact)
)


def _key_conflict_sql(fact: Table, key: tuple[str, ...]) -> str:
    key_match = " AND ".join(f"kept.{column} = offer.{column}" for column in key)
    return f"""count(*) OVER (PARTITION BY {", ".join(key)}) > 1
        OR EXISTS (SELECT 1 FROM {fact.name} kept WHERE {key_match})"""


APPEND_BATCHES = _union_all(
    f"""SELECT '{fact.name}' AS table_name, batch_id, count(*) AS offered,
        count(*) FILTER (bad) AS faulty, CASE WHEN bool_or(bad) THEN 0 ELSE count(*) END AS loaded
        FROM (SELECT batch_id, {validation_outcome_sql(fact)} <> 'accepted'
                  OR {" OR ".join(_key_conflict_sql(fact, key) for key in fact.unique_keys.values())} AS bad
              FROM (SELECT DISTINCT * FROM {staging_table.name}) offer)
        GROUP BY batch_id""" for fact, staging_table in STAGING_TABLES.items()
)

UPSERT_REVISIONS = f"""
WITH winners AS (
    SELECT * FROM staged_indicator WHERE {validation_outcome_sql(FACT_INDICATOR)} = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY country_id, time_id, indicator_id, source_id
        ORDER BY revised_at DESC, received_at DESC, value DESC, is_interpolated DESC,
                 quality_flag DESC NULLS LAST) = 1
)
SELECT country_id, time_id, indicator_id, source_id,
       coalesce(kept.indicator_fact_id,
                (SELECT coalesce(max(indicator_fact_id), 0) FROM fact_indicator)
                + row_number() OVER (PARTITION BY kept.indicator_fact_id
                    ORDER BY country_id, time_id, indicator_id, source_id)) AS indicator_fact_id,
       {_to_amount_sql("winners.value")} AS value, winners.is_interpolated, winners.quality_flag,
       CASE WHEN kept.indicator_fact_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM winners LEFT JOIN fact_indicator kept USING (country_id, time_id, indicator_id, source_id)
UNION ALL BY NAME
SELECT *, 'untouched' AS action
FROM fact_indicator ANTI JOIN winners USING (country_id, time_id, indicator_id, source_id)
"""

_STORED_IDS = (
    "SELECT code, min(country_id) AS country_id FROM dim_country GROUP BY code"
)


def _merged(fact: Table, source_sql: str, condition: str = "true") -> str:
    primary_key = fact.primary_key
    join_key = ", ".join(fact.natural_key)
    has_changed = " OR ".join(
        f"fresh.{name} IS DISTINCT FROM kept.{name}" for name in fact.attributes
    )
    return f"""
    WITH fresh AS (
        SELECT * FROM ({source_sql}) WHERE coalesce(length(quality_flag), 0) <= 20 AND {condition}
    )
    SELECT coalesce({primary_key}, (SELECT coalesce(max({primary_key}), 0) FROM {fact.name})
                    + row_number() OVER (PARTITION BY {primary_key} ORDER BY {join_key})) AS {primary_key},
           fresh.*,
           CASE WHEN kept.{primary_key} IS NULL THEN 'inserted'
                WHEN {has_changed} THEN 'updated' ELSE 'unchanged' END AS action
    FROM fresh LEFT JOIN {fact.name} kept USING ({join_key})
    UNION ALL BY NAME
    SELECT *, 'untouched' AS action FROM {fact.name} ANTI JOIN fresh USING ({join_key})
    """


MERGE_RELEASE = _merged(FACT_MIGRATION, _migration_rows_sql(_STORED_IDS))

MERGE_INDICATOR_RELEASE = _merged(
    FACT_INDICATOR, _indicator_rows_sql(_STORED_IDS), "value IS NOT NULL"
)


def _total_sql(table: Table) -> str:
    return f"coalesce(sum({table.measure or 0}), 0)::DECIMAL(38, 2) AS total"


LAYOUT_FACTS = _union_all(
    f"""SELECT '{fact.name}' AS table_name, {fact.kind.primary_key} AS measure_id, time_id,
        count(*) AS row_count, count(DISTINCT country_id) AS countries, {_total_sql(fact)}
        FROM {fact.name} GROUP BY measure_id, time_id"""
    for fact in FACTS
)


def _control_totals_sql(table: Table) -> str:
    null_count = " + ".join(f"count(*) - count({column})" for column in table.columns)
    text_lengths = [
        f"coalesce(sum(length({f.name})), 0)"
        for f in table.fields
        if f.type == "string"
    ]
    return f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, {null_count} AS null_cells,
        ({" + ".join(text_lengths) or 0})::BIGINT AS text_length, {_total_sql(table)} FROM {table.name}"""


EXPORT_TO_DATABASE = _union_all(_control_totals_sql(table) for table in TABLES)

NET_BALANCE_VIEW = net_balance_sql("fact_migration")

BALANCE_FOR_COUNTRY = f"SELECT * FROM ({NET_BALANCE_VIEW}) WHERE country_id = 1"

READ_WAREHOUSE = f"""
SELECT code, name, year, inflow, outflow, net
FROM ({NET_BALANCE_VIEW}) JOIN dim_country USING (country_id) JOIN dim_time USING (time_id)
"""

INTERPOLATED_SHARE = _union_all(
    f"""SELECT '{fact.name}' AS table_name, kind.name AS measure, year, count(*) AS facts,
        count(*) FILTER (is_interpolated) AS interpolated, count(quality_flag) AS flagged,
        100 * coalesce(sum({fact.measure}) FILTER (is_interpolated), 0)::DOUBLE
            / nullif(sum({fact.measure}), 0)::DOUBLE AS interpolated_pct
        FROM {fact.name} JOIN dim_country USING (country_id) JOIN dim_time USING (time_id)
        JOIN {fact.kind.name} kind USING ({fact.kind.primary_key}) GROUP BY measure, year"""
    for fact in STAGING_TABLES
)

PREVIEW_FACTS = """
SELECT *, count(*) OVER () AS table_rows FROM fact_migration ORDER BY migration_id LIMIT 10
"""

STAR_JOIN_MIGRATION = """
SELECT migration_id, code, dim_country.name, region, year, dim_flow_type.name AS flow_type, migrants
FROM fact_migration JOIN dim_country USING (country_id) JOIN dim_time USING (time_id)
JOIN dim_flow_type USING (flow_type_id)
"""

STAR_JOIN_INDICATORS = """
SELECT indicator_fact_id, code, year, dim_indicator.name AS indicator, value
FROM fact_indicator JOIN dim_country USING (country_id) JOIN dim_time USING (time_id)
JOIN dim_indicator USING (indicator_id)
"""

READ_FROM_DATABASE = f"""
SELECT 'migration' AS fact, migration_id AS fact_id, code, year, flow_type AS measure,
       migrants::DECIMAL(38, 2) AS value
FROM ({STAR_JOIN_MIGRATION})
UNION ALL
SELECT 'indicator', indicator_fact_id, code, year, indicator, value FROM ({STAR_JOIN_INDICATORS})
"""
