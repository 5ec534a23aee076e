"""Row-oriented DuckDB SQL equivalents of the queries in `panelflow.queries.ingest`."""

_SPACES = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_TOKEN = f"[^{_SPACES}]+"
_EDGE_SPACES = f"^[{_SPACES}]+|[{_SPACES}]+$"


def _parse_number_sql(token: str) -> str:
    return rf"""CASE WHEN regexp_full_match({token}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({token} AS DOUBLE)) THEN TRY_CAST({token} AS DOUBLE) END"""


def _member_sql(dimension: str) -> str:
    return f"members[list_position(dimensions, '{dimension}')]"


def _members_match_sql(**conditions: str) -> str:
    return " AND ".join(
        f"coalesce({_member_sql(d)} = '{m}', true)" for d, m in conditions.items()
    )


_ALL_MIGRANTS = _members_match_sql(
    freq="A", unit="NR", sex="T", age="TOTAL", agedef="COMPLET"
)
_FLOW = """CASE dataset
    WHEN 'migr_imm1ctz' THEN 'immigration' WHEN 'migr_emi1ctz' THEN 'emigration'
END"""
_MEASURE = f"""CASE
    WHEN dataset = 'demo_gind' AND {_members_match_sql(freq="A", indic_de="AVG")} THEN 'population'
    WHEN dataset = 'nama_10_pc' AND {_members_match_sql(freq="A", unit="CLV10_EUR_HAB", na_item="B1GQ")}
        THEN 'gdp'
    WHEN dataset = 'lfsa_urgan'
        AND {_members_match_sql(freq="A", unit="PC", sex="T", age="Y15-74", citizen="TOTAL")} THEN 'unemployment'
    WHEN {_ALL_MIGRANTS} AND {_members_match_sql(citizen="TOTAL")} THEN {_FLOW}
END"""

_HEADERS = rf"""
SELECT file_id, dataset, released_at,
       [regexp_replace(name, '{_EDGE_SPACES}', '', 'g')
        FOR name IN list_append(names[:-2], split_part(names[-1], '\', 1))] AS dimensions,
       [regexp_replace(label, '{_EDGE_SPACES}', '', 'g') FOR label IN labels] AS periods
FROM (SELECT *, string_split(split_part(header, chr(9), 1), ',') AS names,
             string_split(header, chr(9))[2:] AS labels
      FROM stat_files)
"""

_LINES = f"""
SELECT *, CASE WHEN dataset IS NULL THEN 'unknown_file'
               WHEN line IS NULL OR NOT regexp_matches(line, '{_TOKEN}') THEN 'blank'
               WHEN len(cells) > len(periods) THEN 'extra_fields'
               WHEN len(members) <> len(dimensions) THEN 'bad_key' END AS fault
FROM (SELECT file_id, line_no, line, count(*) AS copies,
             string_split(split_part(line, chr(9), 1), ',') AS members,
             string_split(line, chr(9))[2:] AS cells
      FROM stat_lines GROUP BY file_id, line_no, line)
LEFT JOIN ({_HEADERS}) USING (file_id)
"""

_WELL_FORMED = f"""
SELECT *, {_MEASURE} AS measure, {_member_sql("geo")} AS code, {_member_sql("citizen")} AS citizen,
       CASE WHEN {_ALL_MIGRANTS} THEN {_FLOW} END AS flow,
       array_to_string([name || '=' || members[list_position(dimensions, name)]
                        FOR name IN list_sort(dimensions)], ',') AS series
FROM ({_LINES}) WHERE fault IS NULL
"""

_OBSERVATIONS = f"""
SELECT * EXCLUDE (label, cell), TRY_CAST(label AS INT) AS year,
       {_parse_number_sql(f"regexp_extract(cell, '{_TOKEN}')")} AS value,
       nullif(regexp_extract_all(cell, '{_TOKEN}')[2], ':') AS flag
FROM (SELECT file_id, line_no, dataset, released_at, series, measure, flow, code, citizen,
             unnest(periods) AS label, unnest(cells) AS cell
      FROM ({_WELL_FORMED}))
WHERE label IN (SELECT year::VARCHAR FROM range(2008, 2025) years(year))
"""

_IS_MEMBER = "IN (SELECT code FROM dim_country)"
_CANDIDATES = (
    f"SELECT * FROM ({_OBSERVATIONS}) WHERE measure IS NOT NULL AND code {_IS_MEMBER}"
)


def _latest_records_sql(subquery: str, keys: str) -> str:
    return f"""
    SELECT {keys}, year, value, flag, file_id, released_at FROM ({subquery})
    QUALIFY row_number() OVER (PARTITION BY {keys}, year
        ORDER BY released_at DESC, file_id DESC, value DESC NULLS LAST, flag DESC NULLS LAST) = 1
    """


def _interpolate_sql(subquery: str, keys: str) -> str:
    return f"""
    SELECT {keys}, year, value, flag,
           coalesce(value, (v1 - v0) / (p1 - p0) * (p - p0) + v0, v0, v1) AS filled,
           value IS NULL AS is_interpolated
    FROM (SELECT *, last_value(value IGNORE NULLS) OVER earlier AS v0,
                 max(p) FILTER (value IS NOT NULL) OVER earlier AS p0,
                 last_value(value IGNORE NULLS) OVER later AS v1,
                 min(p) FILTER (value IS NOT NULL) OVER later AS p1
          FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY year) AS p FROM ({subquery}))
          WINDOW earlier AS (PARTITION BY {keys} ORDER BY p),
                 later AS (PARTITION BY {keys} ORDER BY p DESC))
    """


SCAN_WIDE_TSV = f"""
SELECT file_id, dataset, split_part(line, chr(9), 1) AS series_key, periods,
       list_resize(cells, len(periods), '') AS cells
FROM (SELECT *, unnest(range(copies)) FROM ({_LINES}) WHERE fault IS NULL)
"""

SPLIT_SERIES_KEY = f"""
SELECT file_id, line_no, unnest(range(1, len(members) + 1))::INT AS position,
       unnest(dimensions) AS dimension, unnest(members) AS member
FROM ({_WELL_FORMED})
"""

PARSE_OBSERVATIONS = f"""
SELECT file_id, line_no, year, dataset, series, value, flag FROM ({_OBSERVATIONS})
"""

READ_SERIES = f"""
SELECT measure, code, year, value, flag FROM ({_latest_records_sql(_CANDIDATES, "measure, code")})
"""

INTERPOLATE_GAPS = _interpolate_sql(READ_SERIES, "measure, code")

LATEST_VALUES = _latest_records_sql(_OBSERVATIONS, "dataset, series")

INTERPOLATE_BREAKDOWNS = f"""
SELECT * EXCLUDE (flag) FROM ({_interpolate_sql(LATEST_VALUES, "dataset, series")})
"""

QUARANTINE_BAD_LINES = f"""
SELECT file_id, line_no, reason, fault IS NULL AS usable, copies, line
FROM (SELECT *, CASE
          WHEN fault IS NOT NULL THEN fault
          WHEN len(cells) < len(periods) THEN 'short'
          WHEN len([token FOR token IN [regexp_extract(cell, '{_TOKEN}') FOR cell IN cells]
                    IF token NOT IN ('', ':') AND {_parse_number_sql("token")} IS NULL]) > 0 THEN 'bad_cell'
      END AS reason FROM ({_LINES}))
WHERE reason IS NOT NULL
"""

INGEST_FUNNEL = f"""
WITH classed AS (
    SELECT file_id, copies, CASE WHEN fault IS NOT NULL THEN 'malformed'
                                 WHEN {_MEASURE} IS NULL THEN 'filtered'
                                 WHEN {_member_sql("geo")} {_IS_MEMBER} THEN 'kept'
                                 ELSE 'outside' END AS outcome
    FROM ({_LINES})
), files AS (
    SELECT file_id, dataset, EXISTS (
        SELECT 1 FROM stat_files other WHERE other.dataset = own.dataset
        AND other.released_at > own.released_at AND other.received_at < own.received_at) AS is_late
    FROM stat_files own
)
SELECT file_id, dataset, coalesce(sum(copies), 0)::BIGINT AS line_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'outside') AS outside,
       count(*) FILTER (outcome = 'kept') AS kept, is_late
FROM files LEFT JOIN classed USING (file_id) GROUP BY file_id, dataset, is_late
"""

DIMENSION_MEMBERS = f"""
SELECT dataset, dimension, member, count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM ({SPLIT_SERIES_KEY}) JOIN stat_files USING (file_id) GROUP BY dataset, dimension, member
"""

REPEATED_OBSERVATIONS = f"""
SELECT measure, code, year, count(*) AS candidates, count(DISTINCT file_id) AS file_count,
       count(DISTINCT [value]) AS distinct_values, min(value) AS low, max(value) AS high,
       count(DISTINCT [value]) FILTER (recency = 1) > 1 AS ambiguous
FROM (SELECT *, rank() OVER (PARTITION BY measure, code, year
                             ORDER BY released_at DESC, file_id DESC) AS recency
      FROM ({_CANDIDATES}))
GROUP BY measure, code, year HAVING count(*) > 1
"""

SERIES_COVERAGE = f"""
WITH runs AS (
    SELECT *, count(value) OVER (PARTITION BY measure, code ORDER BY year) AS run
    FROM ({READ_SERIES})
), gaps AS (
    SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY measure, code, run) AS gap
    FROM runs
), expected AS (
    SELECT DISTINCT code,
           unnest(['immigration', 'emigration', 'population', 'gdp', 'unemployment']) AS measure
    FROM dim_country
)
SELECT measure, code, count(year)::INT AS year_count, (count(year) - count(value))::INT AS missing,
       count(flag)::INT AS flagged, min(year) FILTER (value IS NOT NULL) AS first_known,
       max(year) FILTER (value IS NOT NULL) AS last_known, coalesce(max(gap), 0)::INT AS longest_gap
FROM expected LEFT JOIN gaps USING (measure, code) GROUP BY measure, code
"""

EXACT_SERIES_COUNTS = f"""
SELECT dataset, year, count(*) AS observations, count(DISTINCT series) AS series_count,
       count(DISTINCT code) AS place_count
FROM ({_OBSERVATIONS}) WHERE value IS NOT NULL GROUP BY dataset, year
"""

_BY_CITIZENSHIP = f"""
SELECT * FROM ({_OBSERVATIONS})
WHERE flow IS NOT NULL AND code {_IS_MEMBER} AND citizen {_IS_MEMBER}
"""

BALANCE_BY_CITIZENSHIP = f"""
SELECT code, citizen, year, max(value) FILTER (flow = 'immigration') AS inflow,
       max(value) FILTER (flow = 'emigration') AS outflow,
       sum(CASE flow WHEN 'immigration' THEN value ELSE -value END) AS net
FROM ({_latest_records_sql(_BY_CITIZENSHIP, "flow, code, citizen")}) GROUP BY code, citizen, year
"""

TOP_CITIZENSHIPS = f"""
SELECT code, row_number() OVER (PARTITION BY code ORDER BY mean_net DESC, citizen)::INT AS top_rank,
       citizen, mean_net, count(*) OVER (PARTITION BY code) AS citizenships
FROM (SELECT code, citizen, avg(net) AS mean_net FROM ({BALANCE_BY_CITIZENSHIP})
      WHERE year BETWEEN 2022 AND 2024 AND net IS NOT NULL GROUP BY code, citizen)
QUALIFY top_rank <= 5
"""

REVISION_HISTORY = f"""
WITH moments AS (
    SELECT * FROM ({_OBSERVATIONS})
    QUALIFY row_number() OVER (PARTITION BY dataset, series, year, released_at
        ORDER BY file_id DESC, value DESC NULLS LAST, flag DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM moments WINDOW w AS (PARTITION BY dataset, series, year ORDER BY released_at)
    QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
        OR flag IS DISTINCT FROM lag(flag) OVER w
)
SELECT dataset, series, year, (row_number() OVER v)::INT AS version, value, flag, file_id,
       released_at AS valid_from, lead(released_at) OVER v AS valid_to,
       value - lag(value) OVER v AS change
FROM changes WINDOW v AS (PARTITION BY dataset, series, year ORDER BY released_at)
"""

RECONCILE_BREAKDOWNS = f"""
WITH known AS (
    SELECT *, ',' || series || ',' AS name FROM ({LATEST_VALUES})
    WHERE value IS NOT NULL AND {_FLOW} IS NOT NULL
), splits AS (
    SELECT dimension, ',' || dimension || '=' || total || ',' AS total_pair, len(parts) AS expected,
           ',' || dimension || '=' || unnest(parts) || ',' AS part_pair
    FROM (VALUES ('sex', 'T', ['M', 'F']), ('age', 'TOTAL', ['Y0-17', 'Y18-66', 'Y67-MAX']),
                 ('citizen', 'TOTAL', ['FOREIGN', 'NATIVE'])) listed(dimension, total, parts)
), wanted AS MATERIALIZED (
    SELECT dataset, series, year, dimension, value AS total, expected,
           replace(name, total_pair, part_pair) AS name
    FROM known JOIN splits ON contains(name, total_pair)
)
SELECT dataset, wanted.series, year, dimension, total, count(*)::INT AS parts,
       sum(value) AS parts_sum, round(total - parts_sum, 6) AS gap,
       CASE WHEN parts < expected THEN 'incomplete' WHEN gap = 0 THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM wanted JOIN known USING (dataset, year, name)
GROUP BY dataset, wanted.series, year, dimension, total, expected
"""
