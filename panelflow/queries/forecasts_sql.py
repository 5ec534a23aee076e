"""DuckDB SQL equivalents of the queries in `panelflow.queries.forecasts` that need no model fitting."""

from panelflow.queries.ingest_sql import INTERPOLATE_GAPS

_WITH_SERIES = f"WITH filled_series AS MATERIALIZED ({INTERPOLATE_GAPS})"

_SPLIT = """
SELECT *, history >= 7 AND position > history - 3 AS is_test FROM (
    SELECT code, measure, year, filled,
           row_number() OVER (PARTITION BY code, measure ORDER BY year)::INT AS position,
           count(*) OVER (PARTITION BY code, measure)::INT AS history
    FROM filled_series WHERE measure IN ('immigration', 'emigration'))
WHERE history >= 5
"""

_PROJECTED = """
SELECT code, measure, year::INT AS year,
       CASE measure WHEN 'gdp' THEN mean + slope * (year - middle)
                    ELSE greatest(mean + slope * (year - middle), 0) END AS projected
FROM (SELECT *, unnest(range(2025, 2030)) AS year FROM (
    SELECT code, measure, avg(filled) AS mean, avg(year) AS middle,
           regr_slope(filled, year) AS slope
    FROM filled_series WHERE measure IN ('gdp', 'unemployment')
    GROUP BY code, measure HAVING count(filled) >= 2))
"""

HOLDOUT_SPLIT = _WITH_SERIES + _SPLIT

EXTRAPOLATE_COVARIATES = _WITH_SERIES + _PROJECTED

ALIGN_COVARIATES = f"""
{_WITH_SERIES}, spans AS (
    SELECT code, measure, list(year ORDER BY year) AS years FROM filled_series
    WHERE filled IS NOT NULL GROUP BY code, measure HAVING count(*) >= 5
), qualified AS (
    SELECT code, flow.measure
    FROM spans flow JOIN spans g USING (code, years) JOIN spans u USING (code, years)
    WHERE flow.measure IN ('immigration', 'emigration')
      AND g.measure = 'gdp' AND u.measure = 'unemployment'
), economy AS (
    SELECT code, year, max(filled) FILTER (measure = 'gdp') AS gdp,
           max(filled) FILTER (measure = 'unemployment') AS unemployment
    FROM (SELECT code, measure, year, filled FROM filled_series UNION ALL ({_PROJECTED}))
    GROUP BY code, year HAVING gdp IS NOT NULL
)
SELECT code, measure, year, year > 2024 AS is_future, filled, gdp, unemployment
FROM qualified JOIN economy USING (code) LEFT JOIN filled_series USING (code, measure, year)
"""

LIST_FORECASTS = """
SELECT row_number() OVER (ORDER BY country_id, time_id, forecast_id) AS position, *
FROM fact_forecast
"""

FORECAST_FOR_COUNTRY = """
SELECT row_number() OVER (ORDER BY year, method, forecast_id) AS position, code, year, value, method
FROM fact_forecast JOIN dim_country USING (country_id) JOIN dim_time USING (time_id)
WHERE code = 'XA' AND flow_type_id = 1
"""

STORED_FORECAST_RMSE = """
SELECT country_id, flow_type_id, method, count(*) AS pairs,
       sqrt(avg(pow(value - migrants, 2))) AS rmse
FROM fact_forecast JOIN fact_migration USING (country_id, time_id, flow_type_id)
WHERE migrants IS NOT NULL GROUP BY country_id, flow_type_id, method
"""

FORECAST_METHOD_GAP = """
WITH latest AS (
    SELECT * FROM fact_forecast QUALIFY row_number() OVER (
        PARTITION BY country_id, time_id, flow_type_id, method = 'random_forest'
        ORDER BY forecast_id DESC) = 1
)
SELECT country_id, time_id, flow_type_id, s.method AS series_method, s.value AS series_value,
       f.value AS forest_value, (s.value::DECIMAL(19, 2) - f.value)::DECIMAL(19, 2) AS gap,
       100 * gap::DOUBLE / nullif(f.value, 0)::DOUBLE AS gap_pct
FROM (SELECT * FROM latest WHERE method <> 'random_forest') s
FULL JOIN (SELECT * FROM latest WHERE method = 'random_forest') f
USING (country_id, time_id, flow_type_id)
"""

OUTLOOK_TOTALS = """
WITH latest AS (
    SELECT country_id, year, name, value,
           CASE method WHEN 'random_forest' THEN 'forest' ELSE 'series' END AS family
    FROM fact_forecast JOIN dim_time USING (time_id) JOIN dim_flow_type USING (flow_type_id)
    QUALIFY row_number() OVER (
        PARTITION BY country_id, year, name, family ORDER BY forecast_id DESC) = 1
)
SELECT year, family, count(*) AS countries, sum(i.value) AS inflow, sum(e.value) AS outflow,
       sum(i.value) - sum(e.value) AS net
FROM latest i JOIN latest e USING (country_id, year, family)
WHERE i.name = 'immigration' AND e.name = 'emigration' GROUP BY year, family
"""
