"""Customer churn analytics: rolling voice quality, support calls and retention priorities.

All windows run over daily-grain data, so their size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellstrata.bronze.campaign import flag_affected_customers
from cellstrata.functions.numbers import exact_mean, round_two_decimals
from cellstrata.functions.times import date_array_literal, local_day
from cellstrata.gold.churn_risk import CHARGES, total_charge
from cellstrata.operators.grouping import deduplicate_by_rank, top_n_per_key, union_all
from cellstrata.operators.staging import stage
from cellstrata.silver.cleaning import is_malformed, parse, cast_integer_columns
from cellstrata.silver.rules import CUSTOMER_RULES

WINDOW_DAYS = 7

# A customer is at risk when MOS is below its threshold and support calls are at or above theirs.
POOR_MOS_THRESHOLD = 2
REPEAT_CALLS_THRESHOLD = 2
PROJECTED_DAYS = 30

RETENTION_LIST_SIZE = 100


def compute_rolling_mos(
    customers: DataFrame, call_tests: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each customer's rolling average of daily mean MOS over seven calendar days."""
    week_window = _trailing_week_window("day")
    rolling_metrics = {
        "avg_mos_7d": F.avg("mos").over(week_window),
        "days_with_mos": F.count("mos").over(week_window).cast("int"),
    }
    timeline = union_all(
        [
            _build_customer_date_spine(customers.select("phone_number"), days),
            _compute_daily_mos(call_tests),
        ]
    )
    return (
        timeline.withColumns(rolling_metrics)
        .where("reported")
        .selectExpr("phone_number", "day AS activity_day", *rolling_metrics)
    )


def compute_rolling_support_calls(billing_lines: DataFrame) -> DataFrame:
    """Compute cumulative, new and rolling seven-day support calls per phone and delivery day."""
    snapshots = _get_daily_snapshots(billing_lines, "custserv_calls")
    cumulative_calls = F.col("custserv_calls").cast("bigint")
    new_calls = F.greatest(
        cumulative_calls
        - F.lag(cumulative_calls).over(_phone_history_window("file_day")),
        F.lit(0),
    )
    rolling_calls = F.sum("new_calls").over(_trailing_week_window("file_day"))
    return snapshots.withColumn("new_calls", new_calls).withColumn(
        "custserv_calls_7d", rolling_calls
    )


def compute_daily_cancellations(billing_lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute at-risk customers, cancellations and retention per delivery day, inside and outside the storm zone.

    A customer is at risk from their second snapshot through the first one that shows them as churned.
    """
    prior_window = _phone_history_window("file_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    snapshots = _get_daily_snapshots(billing_lines, "churn", *CHARGES).withColumn(
        "had_left", F.max("churn").over(prior_window)
    )
    daily_totals = (
        flag_affected_customers(snapshots.where("NOT had_left"), logs)
        .groupBy("file_day", "affected")
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if("churn").alias("cancellations"),
            F.sum(F.when(F.col("churn"), total_charge())).alias("lost_charge_eur"),
        )
    )
    retention_rate = F.product(1 - F.col("cancellations") / F.col("at_risk"))
    return daily_totals.withColumn(
        "retained_share",
        retention_rate.over(Window.partitionBy("affected").orderBy("file_day")),
    )


def revenue_at_risk(
    customers: DataFrame,
    call_tests: DataFrame,
    support_calls: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Project 30 days of charges for customers with poor voice quality and repeated support calls.

    ``support_calls`` is the output of :func:`compute_rolling_support_calls`. The three inputs are unioned
    into one timeline so that they share a single shuffle.
    """
    date_spine = _build_customer_date_spine(
        customers.select("phone_number", total_charge().alias("daily_charge_eur")), days
    )
    daily_calls = support_calls.selectExpr(
        "phone_number", "file_day AS day", "new_calls"
    )
    week_window = _trailing_week_window("day")
    rolling_metrics = {
        "avg_mos_7d": F.avg("mos").over(week_window),
        "custserv_calls_7d": F.coalesce(F.sum("new_calls").over(week_window), F.lit(0)),
    }
    # Round so that floating-point error cannot push a mean of exactly 2 below the threshold.
    is_at_risk = (F.round("avg_mos_7d", 12) < POOR_MOS_THRESHOLD) & (
        F.col("custserv_calls_7d") >= REPEAT_CALLS_THRESHOLD
    )
    return (
        union_all([date_spine, _compute_daily_mos(call_tests), daily_calls])
        .withColumns(rolling_metrics)
        .where("reported")
        .select(
            "phone_number",
            F.col("day").alias("activity_day"),
            *rolling_metrics,
            "daily_charge_eur",
            F.when(is_at_risk, PROJECTED_DAYS * F.col("daily_charge_eur"))
            .otherwise(0.0)
            .alias("revenue_at_risk_eur"),
        )
    )


def rank_retention_priorities(
    churn_mart: DataFrame, top_n: int = RETENTION_LIST_SIZE
) -> DataFrame:
    """Return each day's top storm-affected, non-churned customers, ranked by revenue at risk."""
    columns = [
        "telefone",
        "receita_em_risco",
        "total_drops",
        "qualidade_audio_mos",
        "total_chamadas_suporte",
    ]
    candidates = churn_mart.where(
        "afetado_tempestade AND NOT desistencia AND receita_em_risco IS NOT NULL"
    )
    order_by = [
        round_two_decimals("receita_em_risco").desc(),
        F.desc("total_drops"),
        F.asc_nulls_last("telefone"),
    ]
    ranked = top_n_per_key(
        candidates.select("data_referencia", *columns),
        ["data_referencia"],
        order_by,
        top_n,
        "priority",
    )
    return ranked.select("data_referencia", "priority", *columns)


def _get_daily_snapshots(
    billing_lines: DataFrame, required_column: str, *extra_columns: str
) -> DataFrame:
    """Return the latest well-formed record with a non-null ``required_column`` per phone and ``file_day``."""
    parsed = cast_integer_columns(parse(billing_lines, CUSTOMER_RULES), CUSTOMER_RULES)
    parsed = stage(
        parsed.select(
            "line_id",
            "file_day",
            "phone_number",
            required_column,
            *extra_columns,
            "destroyed",
        )
    ).rows
    valid = (
        parsed.where(~is_malformed())
        .dropna(subset=["phone_number", required_column])
        .drop("destroyed")
    )
    latest = deduplicate_by_rank(valid, ["phone_number", "file_day"], "line_id")
    return latest.select("phone_number", "file_day", required_column, *extra_columns)


def _build_customer_date_spine(customers: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build one row per customer and day, flagged as ``reported``. Customers without a phone number are dropped."""
    with_phone = customers.dropna(subset="phone_number")
    return with_phone.withColumn("day", F.explode(date_array_literal(days))).withColumn(
        "reported", F.lit(True)
    )


def _compute_daily_mos(call_tests: DataFrame) -> DataFrame:
    by_phone_day = call_tests.dropna(subset=["phone_number", "mos"]).groupBy(
        "phone_number", local_day("date_of_test").alias("day")
    )
    return by_phone_day.agg(exact_mean(F.col("mos")).alias("mos"))


def _phone_history_window(date_column: str) -> WindowSpec:
    return Window.partitionBy("phone_number").orderBy(F.unix_date(date_column))


def _trailing_week_window(date_column: str) -> WindowSpec:
    return _phone_history_window(date_column).rangeBetween(
        1 - WINDOW_DAYS, Window.currentRow
    )
