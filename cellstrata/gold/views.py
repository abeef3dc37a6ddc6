"""Named views for dashboards and analysts. They always reflect the latest build of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellstrata.warehouse.catalog import quote_sql_literal
from cellstrata.warehouse.store import Warehouse
from cellstrata.warehouse.tables import CHURN_RISK, NETWORK_QUALITY

# The published metrics match a many-to-many join of tower rows and customer rows on day.
# Multiplying each side's totals by the other side's row count reproduces them without materialising the fan-out.
_EXECUTIVE_VIEW_SQL = """
WITH network AS (
    SELECT CAST(data_hora AS date) AS dia, zona, count(*) AS tower_rows,
        count(DISTINCT id_antena_conectada) FILTER (WHERE NOT estado_antena) AS down,
        avg(potencia_rsrp) AS rsrp, avg(ruido_sinr) AS sinr, sum(telefones_falha) AS failing
    FROM {network_quality}
    GROUP BY ALL
), customers AS (
    SELECT data_referencia AS dia, count(*) AS customer_rows, avg(qualidade_audio_mos) AS mos,
        sum(receita_em_risco) AS revenue, count_if(desistencia) AS churners, count_if(afetado_tempestade) AS exposed
    FROM {churn_risk}
    GROUP BY ALL
)
SELECT dia, zona, down AS antenas_down, rsrp AS rsrp_medio_dbm, sinr AS sinr_medio_db,
    failing * coalesce(customer_rows, 1) AS total_telefones_falha,
    mos AS mos_medio,
    tower_rows * revenue AS receita_em_risco_eur,
    tower_rows * coalesce(churners, 0) AS churns_dia,
    tower_rows * coalesce(exposed, 0) AS clientes_zona_afetada
FROM network LEFT JOIN customers USING (dia)
"""

_CURRENT_QUALITY_VIEW_SQL = """
SELECT id_antena_conectada, latest.*
FROM (
    SELECT id_antena_conectada, max_by(
        struct(gold_row_id, data_hora, zona, torre_latitude, torre_longitude, estado_antena, tecnologia_rede,
            potencia_rsrp, ruido_sinr, telefones_falha),
        struct(data_hora, -gold_row_id)) AS latest
    FROM {network_quality}
    WHERE data_hora IS NOT NULL AND id_antena_conectada IS NOT NULL
    GROUP BY id_antena_conectada
)
"""

_MASKED_CHURN_VIEW_SQL = """
SELECT sha2({salt} || telefone, 256) AS phone_hash, data_referencia, afetado_tempestade, receita_em_risco,
    tempo_subscrito, total_chamadas_suporte, total_drops, qualidade_audio_mos, desistencia
FROM {churn_risk}
"""


def publish_executive_view(
    warehouse: Warehouse, name: str = "vw_storm_impact_executive"
) -> DataFrame:
    """Publish a view that summarises both marts by day and zone.

    Its totals are inflated by join fan-out; ``compute_impact_by_zone`` avoids the double counting.
    """
    table_names = {
        "network_quality": warehouse.sql_name(NETWORK_QUALITY),
        "churn_risk": warehouse.sql_name(CHURN_RISK),
    }
    return warehouse.catalog.publish_view(
        name, _EXECUTIVE_VIEW_SQL.format(**table_names)
    )


def publish_current_quality(
    warehouse: Warehouse, name: str = "vw_network_quality_current"
) -> DataFrame:
    """Publish a view of the latest network quality record for each antenna."""
    query = _CURRENT_QUALITY_VIEW_SQL.format(
        network_quality=warehouse.sql_name(NETWORK_QUALITY)
    )
    return warehouse.catalog.publish_view(name, query)


def publish_masked_churn(
    warehouse: Warehouse, salt: str, name: str = "vw_churn_risk_masked"
) -> DataFrame:
    """Publish a view of the churn mart that replaces each phone number with a salted hash.

    The salt is part of the view definition, and anyone who has it can easily brute-force nine-digit numbers.
    Grant analysts access to the view's rows, but not to its definition.
    """
    query = _MASKED_CHURN_VIEW_SQL.format(
        salt=quote_sql_literal(salt), churn_risk=warehouse.sql_name(CHURN_RISK)
    )
    return warehouse.catalog.publish_view(name, query)
