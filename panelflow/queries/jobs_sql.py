"""DuckDB SQL equivalents of the queries in `panelflow.queries.jobs` with model-independent results."""

from panelflow.queries.analysis_sql import yearly_totals_sql
from panelflow.queries.forecasts_sql import ALIGN_COVARIATES, HOLDOUT_SPLIT
from panelflow.queries.warehouse_sql import (
    BUILD_FACT_INDICATOR,
    BUILD_FACT_MIGRATION,
    MERGE_INDICATOR_RELEASE,
    MERGE_RELEASE,
    foreign_keys_exist_sql,
    net_balance_sql,
    validation_outcome_sql,
)
from panelflow.schema import FACT_INDICATOR, FACT_MIGRATION

_BUILT_FACTS = f"""
SELECT 'fact_migration' AS table_name, country_id, time_id, source_id, is_interpolated,
       migrants::DECIMAL(38, 2) AS amount, coalesce(length(quality_flag), 0) <= 20 AS is_loaded
FROM ({BUILD_FACT_MIGRATION})
UNION ALL
SELECT 'fact_indicator', country_id, time_id, source_id, is_interpolated, value,
       coalesce(length(quality_flag), 0) <= 20 AND value IS NOT NULL
FROM ({BUILD_FACT_INDICATOR})
"""

LOAD_REPORT = f"""
SELECT table_name, (fixed_rows + count(*) FILTER (is_loaded))::BIGINT AS row_count,
       count(*) FILTER (NOT is_loaded) AS rejected,
       count(*) FILTER (is_loaded AND is_interpolated) AS interpolated,
       coalesce(sum(amount) FILTER (is_loaded), 0)::DECIMAL(38, 2) AS total
FROM (VALUES ('dim_country', (SELECT count(DISTINCT code) FROM dim_country)), ('dim_time', 17),
             ('dim_flow_type', 2), ('dim_source', 5), ('dim_indicator', 3),
             ('fact_migration', 0), ('fact_indicator', 0)) loaded(table_name, fixed_rows)
LEFT JOIN ({_BUILT_FACTS}) USING (table_name) GROUP BY table_name, fixed_rows
"""

_LOADED_PANEL = f"""
SELECT time_id + 2007 AS year, max(amount) FILTER (source_id = 1) AS inflow,
       max(amount) FILTER (source_id = 2) AS outflow, inflow - outflow AS net
FROM ({_BUILT_FACTS}) WHERE is_loaded GROUP BY country_id, time_id HAVING count(*) = 5
"""

REFRESH_REPORT = f"""
SELECT year::INT AS year, inflow, outflow, net, coalesce(panel_rows, 0) AS panel_rows,
       CASE WHEN year <= 2024 THEN 0 ELSE
           (SELECT count(filled) FROM ({HOLDOUT_SPLIT}) WHERE position = 1)
           + (SELECT count(*) FROM ({ALIGN_COVARIATES}) WHERE year = 2025) END AS forecast_rows
FROM range(2008, 2030) years(year) LEFT JOIN ({yearly_totals_sql(_LOADED_PANEL)}) USING (year)
"""

REFRESHED_COUNTRIES = f"""
WITH flows AS ({MERGE_RELEASE}), indicators AS ({MERGE_INDICATOR_RELEASE}), forecast_series AS (
    SELECT code FROM ({HOLDOUT_SPLIT}) WHERE position = 1 AND filled IS NOT NULL
    UNION ALL SELECT code FROM ({ALIGN_COVARIATES}) WHERE year = 2025
), facts AS (
    SELECT country_id, migration_id, action FROM flows
    UNION ALL BY NAME SELECT country_id, indicator_fact_id, action, value FROM indicators
    UNION ALL BY NAME SELECT country_id, net FROM ({net_balance_sql("flows")})
    UNION ALL BY NAME SELECT country_id, 5 AS forecasts FROM forecast_series
    JOIN (SELECT code, min(country_id) AS country_id FROM dim_country GROUP BY code) USING (code)
)
SELECT country_id, count(migration_id) AS migration_rows,
       count(indicator_fact_id) AS indicator_rows,
       coalesce(sum(forecasts), 0)::BIGINT AS forecast_rows,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated, coalesce(sum(net), 0)::BIGINT AS net,
       coalesce(sum(value), 0)::DECIMAL(38, 2) AS indicator_total
FROM dim_country LEFT JOIN facts USING (country_id) GROUP BY country_id
"""

DAILY_OUTCOMES = f"""
SELECT day, outcome, count(*) AS row_count,
       count(*) FILTER (received_at > revised_at + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT *, revised_at::DATE AS day, {validation_outcome_sql(FACT_INDICATOR)} AS outcome
      FROM (SELECT DISTINCT * FROM staged_indicator))
GROUP BY day, outcome
"""

REVISED_NET_BALANCE = f"""
WITH winners AS (
    SELECT * FROM staged_migration WHERE {foreign_keys_exist_sql(FACT_MIGRATION)}
    QUALIFY row_number() OVER (PARTITION BY country_id, time_id, flow_type_id, source_id
        ORDER BY revised_at DESC, received_at DESC, migrants DESC NULLS LAST) = 1
), revised AS (
    SELECT * FROM fact_migration
    ANTI JOIN winners USING (country_id, time_id, flow_type_id, source_id)
    UNION ALL BY NAME SELECT * FROM winners
)
{net_balance_sql("revised")}
"""
