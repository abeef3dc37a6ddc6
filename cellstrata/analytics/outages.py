"""Outage analytics on daily tower inventory snapshots: extent, duration and customer impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstrata.district import STORM
from cellstrata.functions.times import date_array_literal, local_day
from cellstrata.gold.churn_risk import total_charge
from cellstrata.gold.coverage import (
    filter_dated_snapshots,
    filter_located_towers,
    get_serving_towers,
    with_nearest_tower,
)
from cellstrata.operators.grouping import collect_distinct_days, union_all
from cellstrata.operators.joins import lookup_join
from cellstrata.operators.nearest import with_nearest_site
from cellstrata.operators.proximity import cluster_nearby
from cellstrata.operators.staging import stage
from cellstrata.warehouse.tables import TOWER_KEY

# Down towers within this distance of each other are grouped into one repair job.
CLUSTER_RADIUS_M = 1_000


def compute_down_fraction(
    towers: DataFrame, baseline_day: date = STORM.first
) -> DataFrame:
    """Count down towers and sites per day, with the ratio of down sites to those on ``baseline_day``."""
    site_counts = (
        filter_dated_snapshots(towers)
        .groupBy("snapshot_day", "lat", "lon")
        .agg(F.count("*").alias("towers"), F.count_if(~F.col("status")).alias("down"))
    )
    daily_counts = site_counts.groupBy("snapshot_day").agg(
        F.sum("towers").alias("tower_count"),
        F.sum("down").alias("down_towers"),
        F.count_if((F.col("down") > 0) & F.isnotnull("lat") & F.isnotnull("lon")).alias(
            "down_sites"
        ),
    )
    baseline = daily_counts.select(
        F.max(F.when(F.col("snapshot_day") == baseline_day, F.col("down_sites")))
    ).scalar()
    return daily_counts.withColumn(
        "fraction_down", F.try_divide("down_sites", baseline)
    )


def find_outage_episodes(towers: DataFrame) -> DataFrame:
    """Return one row per tower and run of consecutive down days. Assumes at most one input row per tower and day."""
    tower_window = Window.partitionBy(*TOWER_KEY).orderBy("snapshot_day")
    next_status, next_day = (
        F.lead(column).over(tower_window) for column in ("status", "snapshot_day")
    )
    is_up_next_day = next_status & (F.datediff(next_day, "snapshot_day") == 1)
    down_snapshots = (
        filter_dated_snapshots(towers)
        .withColumn("up_tomorrow", is_up_next_day)
        .where(~F.col("status"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    runs = down_snapshots.withColumn(
        "run", F.unix_date("snapshot_day") - F.row_number().over(tower_window)
    )
    episodes = runs.groupBy(*TOWER_KEY, "run").agg(
        F.min("snapshot_day").alias("first_day"),
        F.max("snapshot_day").alias("last_day"),
        F.count("*").cast("int").alias("days_down"),
        (F.count_if("up_tomorrow") > 0).alias("repaired"),
    )
    return episodes.drop("run")


def detect_inventory_changes(towers: DataFrame) -> DataFrame:
    """Return towers that were added, were removed, went down or were repaired since the previous snapshot."""
    snapshots = filter_dated_snapshots(towers).select(
        "snapshot_day", *TOWER_KEY, "status"
    )
    days = collect_distinct_days(snapshots, F.col("snapshot_day"))
    next_snapshot_day = F.try_element_at(
        F.map_from_arrays(date_array_literal(days[:-1]), date_array_literal(days[1:])),
        "snapshot_day",
    )
    previous_snapshots = snapshots.withColumn(
        "snapshot_day", next_snapshot_day
    ).withColumnRenamed("status", "status_before")

    current_status = F.max("status")
    previous_status = F.max("status_before")
    change_kind = (
        F.when(previous_status.isNull(), "added")
        .when(current_status.isNull(), "removed")
        .when(previous_status & ~current_status, "went_down")
        .when(current_status & ~previous_status, "repaired")
    )
    combined = union_all([snapshots, previous_snapshots]).where(
        F.col("snapshot_day").isin(days[1:])
    )
    return (
        combined.groupBy("snapshot_day", *TOWER_KEY)
        .agg(change_kind.alias("change_kind"))
        .dropna(subset="change_kind")
    )


def cluster_outages(towers: DataFrame, radius_m: float = CLUSTER_RADIUS_M) -> DataFrame:
    """Cluster each day's down towers into connected components, linking towers at most ``radius_m`` apart."""
    down_snapshots = _get_down_snapshots(filter_located_towers(towers)).select(
        "snapshot_row_id", "snapshot_day", "lat", "lon"
    )
    return cluster_nearby(
        down_snapshots, "snapshot_row_id", ["snapshot_day"], radius_m
    ).selectExpr(
        "snapshot_row_id",
        "snapshot_day",
        "cluster_id AS area_id",
        "cluster_size AS area_towers",
    )


def compute_outage_revenue_impact(
    customers: DataFrame, logs: DataFrame, towers: DataFrame
) -> DataFrame:
    """Aggregate logs, affected customers, churners and revenue per down tower and day."""
    phone_log_counts = (
        _get_logs_at_down_towers(logs, towers)
        .groupBy("snapshot_row_id", "phone_number")
        .count()
    )
    billing = customers.select(
        "phone_number",
        "churn",
        total_charge().alias("charge"),
        F.lit(True).alias("billed"),
    )
    count_exprs = {
        "log_count": F.sum("count"),
        "customers": F.count("billed"),
        "churners": F.count_if("churn"),
    }
    impact = (
        phone_log_counts.join(billing, "phone_number", "left")
        .groupBy("snapshot_row_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum("charge").alias("revenue_eur"),
        )
    )
    outages = _get_down_snapshots(filter_located_towers(towers)).select(
        "snapshot_row_id", "snapshot_day", "cell"
    )
    return outages.join(impact, "snapshot_row_id", "left").fillna(
        0, subset=list(count_exprs)
    )


def find_fallback_towers(logs: DataFrame, towers: DataFrame) -> DataFrame:
    """For each log whose nearest tower was down, find the nearest tower that was active that day."""
    affected_logs = _get_logs_at_down_towers(logs, towers).selectExpr(
        "silver_row_id AS log_row_id",
        "snapshot_day AS log_day",
        "tower_row_id AS down_tower_row_id",
        "distance_m AS down_distance_m",
        "latitude",
        "longitude",
    )
    active_towers = (
        filter_dated_snapshots(towers)
        .where("status")
        .selectExpr("silver_row_id", "snapshot_day AS log_day", "lat", "lon")
    )
    return with_nearest_site(
        stage(affected_logs).rows, active_towers, "silver_row_id", within=["log_day"]
    ).selectExpr(
        "log_row_id",
        "log_day",
        "down_tower_row_id",
        "down_distance_m",
        "site.silver_row_id AS active_row_id",
        "distance_m AS active_distance_m",
    )


def _get_down_snapshots(towers: DataFrame) -> DataFrame:
    return (
        filter_dated_snapshots(towers)
        .where(~F.col("status"))
        .withColumnRenamed("silver_row_id", "snapshot_row_id")
    )


def _get_logs_at_down_towers(logs: DataFrame, towers: DataFrame) -> DataFrame:
    """Return logs whose nearest tower was down that day, with one row per matching snapshot.

    Each tower's down days are encoded in a 64-bit mask (day modulo 64). The nearest-tower search runs once,
    and the mask pre-filters its results before they are staged and joined to the snapshots.
    """
    serving_towers = get_serving_towers(towers)
    join_keys = ["tower_row_id", "snapshot_day"]
    staged_outages = stage(
        _get_down_snapshots(towers)
        .join(serving_towers, list(TOWER_KEY))
        .select("snapshot_row_id", *join_keys)
    )
    day_bit = F.expr("shiftleft(1L, unix_date(snapshot_day) & 63)")
    down_day_masks = staged_outages.rows.groupBy("tower_row_id").agg(
        F.bit_or(day_bit).alias("days_down")
    )
    sites = serving_towers.select("tower_row_id", "lat", "lon").join(
        down_day_masks, "tower_row_id", "left"
    )
    tower_logs = with_nearest_tower(logs, sites).withColumn(
        "snapshot_day", local_day("timestamp_log")
    )
    candidates = tower_logs.where(day_bit.bitwiseAND(F.col("days_down")) != 0).drop(
        "days_down", "timestamp_log"
    )
    return lookup_join(
        stage(candidates).rows, staged_outages.rows, join_keys, staged_outages.size
    )
