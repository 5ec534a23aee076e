"""DuckDB SQL equivalents of the deterministic queries in `panelflow.queries.analysis`."""

from panelflow.queries.warehouse_sql import STAR_JOIN_INDICATORS, STAR_JOIN_MIGRATION

_SUMS = """coalesce(sum(inflow), 0)::BIGINT AS inflow, coalesce(sum(outflow), 0)::BIGINT AS outflow,
       coalesce(sum(net), 0)::BIGINT AS net"""

PAIR_FLOWS = f"""
WITH flows AS ({STAR_JOIN_MIGRATION})
SELECT code, year, i.migrants AS inflow, e.migrants AS outflow, i.migrants - e.migrants AS net
FROM flows i JOIN flows e USING (code, year)
WHERE i.flow_type = 'immigration' AND e.flow_type = 'emigration'
"""

ANALYTIC_PANEL = f"""
WITH indicators AS ({STAR_JOIN_INDICATORS})
SELECT code, year, inflow, outflow, net, g.value AS gdp, u.value AS unemployment,
       p.value AS population,
       1e3 * inflow / nullif(p.value, 0)::DOUBLE AS inflow_per_1000,
       1e3 * outflow / nullif(p.value, 0)::DOUBLE AS outflow_per_1000,
       1e3 * net / nullif(p.value, 0)::DOUBLE AS net_per_1000
FROM ({PAIR_FLOWS}) JOIN indicators g USING (code, year) JOIN indicators u USING (code, year)
JOIN indicators p USING (code, year)
WHERE g.indicator = 'gdp' AND u.indicator = 'unemployment' AND p.indicator = 'population'
"""

PANEL_DROPOUTS = f"""
SELECT *, inflow_facts * outflow_facts * gdp_facts * unemployment_facts * population_facts
          AS panel_rows
FROM (SELECT code, year, count(*) FILTER (flow_type = 'immigration') AS inflow_facts,
             count(*) FILTER (flow_type = 'emigration') AS outflow_facts,
             count(*) FILTER (indicator = 'gdp') AS gdp_facts,
             count(*) FILTER (indicator = 'unemployment') AS unemployment_facts,
             count(*) FILTER (indicator = 'population') AS population_facts
      FROM (({STAR_JOIN_MIGRATION}) UNION ALL BY NAME ({STAR_JOIN_INDICATORS}))
      WHERE flow_type IN ('immigration', 'emigration')
         OR indicator IN ('gdp', 'unemployment', 'population')
      GROUP BY code, year)
WHERE panel_rows <> 1
"""


def yearly_totals_sql(panel_sql: str) -> str:
    return (
        f"SELECT year, {_SUMS}, count(*) AS panel_rows FROM ({panel_sql}) GROUP BY year"
    )


YEARLY_TOTALS = yearly_totals_sql(ANALYTIC_PANEL)

ENDPOINT_CHANGE = f"""
WITH totals AS ({YEARLY_TOTALS})
SELECT *, 100 * (end_total / nullif(start_total, 0) - 1) AS change_pct FROM (
    SELECT 'inflow' AS measure, max(inflow) FILTER (year = 2008) AS start_total,
           max(inflow) FILTER (year = 2024) AS end_total FROM totals
    UNION ALL
    SELECT 'outflow', max(outflow) FILTER (year = 2008), max(outflow) FILTER (year = 2024)
    FROM totals)
"""

RECENT_MEAN_BALANCE = f"""
SELECT code, avg(net) AS mean_net, count(*) AS panel_rows, count(net) AS known_rows
FROM ({ANALYTIC_PANEL}) WHERE year BETWEEN 2022 AND 2024 GROUP BY code
"""

TOP_COUNTRY_HISTORY = f"""
SELECT top_rank, code, mean_net, year, net
FROM (SELECT *, row_number() OVER (ORDER BY mean_net DESC NULLS LAST, code)::INT AS top_rank
      FROM ({RECENT_MEAN_BALANCE}))
JOIN ({ANALYTIC_PANEL}) USING (code) WHERE top_rank <= 5
"""

REGIONAL_TRENDS = f"""
SELECT region, year, count(DISTINCT code) AS countries, {_SUMS},
       avg(net_per_1000) AS mean_net_per_1000
FROM ({ANALYTIC_PANEL})
JOIN (SELECT code, coalesce(min(region), 'unknown') AS region FROM dim_country GROUP BY code)
USING (code) GROUP BY region, year
"""

COUNTRY_PROFILE = f"""
SELECT code, avg(inflow) AS inflow, avg(outflow) AS outflow, avg(net) AS net,
       avg(inflow_per_1000) AS inflow_per_1000, avg(outflow_per_1000) AS outflow_per_1000,
       avg(net_per_1000) AS net_per_1000, avg(gdp) AS gdp, avg(unemployment) AS unemployment,
       count(*) AS panel_rows
FROM ({ANALYTIC_PANEL}) GROUP BY code
"""

_CORRELATION_COLUMNS = (
    "inflow_per_1000",
    "outflow_per_1000",
    "net_per_1000",
    "gdp",
    "unemployment",
)

CORRELATION_MATRIX = f"WITH profile AS MATERIALIZED ({COUNTRY_PROFILE}) " + " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS r
        FROM profile WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in _CORRELATION_COLUMNS
    for y in _CORRELATION_COLUMNS
)

# The p-value uses the finite series for Student's t (Abramowitz and Stegun, 26.7.3 and 26.7.4).
PEARSON_TEST = f"""
SELECT x, y, n, r, round(p, 6) AS p, coalesce(p < 0.05, false) AS significant FROM (
    SELECT *, CASE WHEN n >= 3 THEN abs(1 - n % 2 * 2 / pi() * asin(least(abs(r), 1))
        - abs(r) / sqrt(pi()) * coalesce(list_sum([
            exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(greatest(1 - r * r, 0), k / 2)
            FOR k IN range(n % 2, n - 3, 2)]), 0)) END AS p
    FROM ({CORRELATION_MATRIX}) WHERE x = 'net_per_1000' AND y IN ('gdp', 'unemployment'))
"""

REGRESSION_LINE = f"""
SELECT *, intercept + slope * gdp AS fitted FROM (
    SELECT code, gdp, net_per_1000,
           nullif(regr_slope(net_per_1000, gdp) OVER (), 'NaN'::DOUBLE) AS slope,
           nullif(regr_intercept(net_per_1000, gdp) OVER (), 'NaN'::DOUBLE) AS intercept
    FROM ({COUNTRY_PROFILE}) WHERE gdp IS NOT NULL AND net_per_1000 IS NOT NULL)
"""


def _z_score_sql(feature: str) -> str:
    stddev = f"nullif(stddev_pop({feature}) OVER (), 0)"
    return f"coalesce(({feature} - avg({feature}) OVER ()) / {stddev}, 0)"


STANDARDIZE_FEATURES = f"""
SELECT code, {_z_score_sql("inflow_per_1000")} AS z_inflow, {_z_score_sql("outflow_per_1000")} AS z_outflow,
       {_z_score_sql("gdp")} AS z_gdp, {_z_score_sql("unemployment")} AS z_unemployment
FROM ({COUNTRY_PROFILE}) WHERE inflow_per_1000 + outflow_per_1000 + gdp + unemployment IS NOT NULL
"""
