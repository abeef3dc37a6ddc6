"""Storm impact by zone and phase, computed from the network quality and churn risk marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.district import STORM, Period
from cellstrata.functions.geo import assign_zone
from cellstrata.functions.times import local_day


def drop_rate_pct(success_count: Column, failure_count: Column) -> Column:
    """Return the percentage of tested phones whose last call failed, or null if none were tested."""
    return F.try_divide(100 * failure_count, success_count + failure_count)


def compute_antenna_drop_rates(network_mart: DataFrame) -> DataFrame:
    """Compute the tested phone count and drop rate for each row of the network quality mart."""
    success_count = F.col("telefones_sucesso")
    failure_count = F.col("telefones_falha")
    return network_mart.select(
        "gold_row_id",
        "data_hora",
        "zona",
        "id_antena_conectada",
        (success_count + failure_count).alias("tested_phones"),
        drop_rate_pct(success_count, failure_count).alias("drop_rate_pct"),
    )


def compare_storm_phases(network_mart: DataFrame, storm: Period = STORM) -> DataFrame:
    """Compare network quality before, during and after the storm, per zone and technology."""
    day = local_day("data_hora")
    phase = (
        F.when(day < storm.first, "before")
        .when(day <= storm.last, "during")
        .otherwise("after")
    )
    phase_metrics = (
        network_mart.dropna(subset="data_hora")
        .groupBy("zona", "tecnologia_rede", phase.alias("phase"))
        .agg(
            F.count("*").alias("tower_days"),
            F.count_if(~F.col("estado_antena")).alias("down_days"),
            F.avg("potencia_rsrp").alias("mean_rsrp"),
            drop_rate_pct(F.sum("telefones_sucesso"), F.sum("telefones_falha")).alias(
                "drop_rate_pct"
            ),
        )
    )
    baseline_rsrp = F.max(F.when(F.col("phase") == "before", F.col("mean_rsrp")))
    zone_technology_window = Window.partitionBy("zona", "tecnologia_rede")
    return phase_metrics.withColumn(
        "rsrp_change", F.col("mean_rsrp") - baseline_rsrp.over(zone_technology_window)
    )


def compute_impact_by_zone(
    network_mart: DataFrame,
    churn_mart: DataFrame,
    logs: DataFrame,
    tiebreak: str = "silver_row_id",
) -> DataFrame:
    """Aggregate antenna and customer metrics per day and zone, counting each antenna and customer once.

    Customers are assigned to the zone of their last log of the day; ``tiebreak`` orders logs with equal timestamps.
    """
    phone_zones = logs.groupBy(
        F.col("phone_number").alias("telefone"),
        local_day("timestamp_log").alias("data_referencia"),
    ).agg(
        F.max_by(
            assign_zone("latitude", "longitude"), F.struct("timestamp_log", tiebreak)
        ).alias("zona")
    )
    customer_metrics = (
        churn_mart.join(phone_zones, ["telefone", "data_referencia"])
        .groupBy(F.col("data_referencia").alias("dia"), "zona")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("desistencia").alias("churners"),
            F.sum("total_drops").alias("total_drops"),
            F.sum("receita_em_risco").alias("revenue_at_risk_eur"),
            F.avg("qualidade_audio_mos").alias("mean_mos"),
        )
    )
    antenna_metrics = (
        network_mart.dropna(subset="data_hora")
        .groupBy(local_day("data_hora").alias("dia"), "zona")
        .agg(
            F.count("*").alias("antennas"),
            F.count_if(~F.col("estado_antena")).alias("antennas_down"),
        )
    )
    count_columns = [
        "antennas",
        "antennas_down",
        "customers",
        "churners",
        "total_drops",
    ]
    return antenna_metrics.join(customer_metrics, ["dia", "zona"], "full").fillna(
        0, subset=count_columns
    )
