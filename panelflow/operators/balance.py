"""Net migration balance: immigration, emigration and their difference per country and year."""

from pyspark.sql import DataFrame

from panelflow.runtime import broadcast_if_small
from panelflow.study import EMIGRATION, IMMIGRATION

VIEW_NAME = "v_net_balance"

# Catalog views must be defined in SQL; `net_balance` runs the same query.
VIEW_DEFINITION = f"""
SELECT country_id, time_id, inflow, outflow, inflow - outflow AS net
FROM (
    SELECT fact.country_id, fact.time_id,
           sum(if(flow.name = '{IMMIGRATION}', fact.migrants, 0)) AS inflow,
           sum(if(flow.name = '{EMIGRATION}', fact.migrants, 0)) AS outflow
    FROM {{facts}} AS fact JOIN {{flow_types}} AS flow USING (flow_type_id)
    WHERE flow.name IN ('{IMMIGRATION}', '{EMIGRATION}')
    GROUP BY fact.country_id, fact.time_id
)
"""


def net_balance(facts: DataFrame, flow_types: DataFrame) -> DataFrame:
    """Compute inflow, outflow and net over all sources, treating a direction without facts as 0.

    The analysis panel intentionally differs: it pairs the facts and leaves a missing flow null.
    """
    flow_types = broadcast_if_small(flow_types)
    return facts.sparkSession.sql(VIEW_DEFINITION, facts=facts, flow_types=flow_types)
