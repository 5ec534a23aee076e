"""Net migration by citizenship, computed directly from the published files."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    first,
    get,
    isnotnull,
    row_number,
    when,
)

from panelflow.operators.lines import (
    filter_to_members,
    get_dimension_member,
    get_study_lines,
)
from panelflow.operators.series import get_latest_records
from panelflow.runtime import durable
from panelflow.sources.tables import Archive
from panelflow.study import DEFAULT_STUDY, EMIGRATION, FLOWS, IMMIGRATION, Study

_CITIZENSHIP_KEYS = ("code", "citizen")


def _drop_citizenship_filter(study: Study) -> Study:
    """Restrict the study to its two flows and drop the filter for the all-citizenships total."""
    sources = []
    for source in study.only(*FLOWS).sources:
        other_conditions = {
            k: v for k, v in source.conditions.items() if k != study.citizen_dimension
        }
        sources.append(replace(source, conditions=other_conditions))
    return replace(study, sources=tuple(sources))


def balance_by_citizenship(
    archive: Archive, members: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return yearly flows per reporting country and citizenship; both must be in `members`.

    Gaps are not filled. `net` treats a missing flow as 0, and is null if both are missing.
    """
    flow_study = _drop_citizenship_filter(study)
    lines = get_study_lines(archive.only(flow_study.datasets), flow_study)
    lines = lines.withColumn("citizen", get_dimension_member(study.citizen_dimension))

    def pivot_measure(measure: str) -> Column:
        return first(
            when(col("measure") == measure, col("statements")), ignorenulls=True
        )

    flows = (
        get_latest_records(
            lines, ("measure", *_CITIZENSHIP_KEYS), study.years, flags=False
        )
        .groupBy(*_CITIZENSHIP_KEYS)
        .agg(
            pivot_measure(IMMIGRATION).alias("arrivals"),
            pivot_measure(EMIGRATION).alias("departures"),
        )
    )
    for column in _CITIZENSHIP_KEYS:
        flows = filter_to_members(flows, column, members)
    flows = flows.selectExpr(
        "*", f"explode(sequence(0, {len(study.years) - 1})) AS slot"
    )
    inflow_record = get("arrivals", "slot")
    outflow_record = get("departures", "slot")
    inflow = inflow_record["value"]
    outflow = outflow_record["value"]
    return flows.select(
        *_CITIZENSHIP_KEYS,
        coalesce(inflow_record["year"], outflow_record["year"]).alias("year"),
        inflow.alias("inflow"),
        outflow.alias("outflow"),
        coalesce(inflow - outflow, inflow, 0 - outflow).alias("net"),
    ).filter(isnotnull("year"))


def top_citizenships(
    archive: Archive, members: DataFrame, study: Study = DEFAULT_STUDY, count: int = 5
) -> DataFrame:
    """Return each country's top citizenships by mean net inflow over the study's recent years.

    A country may report on every citizenship, but its window partition stays small because Spark
    applies the ``row_number`` limit within each task before the shuffle.
    """
    recent_study = replace(study, first_year=study.recent_years[0])
    means = durable(
        balance_by_citizenship(archive, members, recent_study)
        .filter(isnotnull("net"))
        .groupBy(*_CITIZENSHIP_KEYS)
        .agg(avg("net").alias("mean_net"))
    )
    rank_window = Window.partitionBy("code").orderBy(desc("mean_net"), "citizen")
    ranked = means.withColumn("top_rank", row_number().over(rank_window))
    citizenship_counts = means.groupBy("code").agg(F.count("*").alias("citizenships"))
    top_rows = ranked.filter(col("top_rank") <= count).join(citizenship_counts, "code")
    return top_rows.select("code", "top_rank", "citizen", "mean_net", "citizenships")
