"""NGN conversion jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.operators import amounts, fx, order_state
from soukflow.plans.core import landed_live_events, raw_event_log
from soukflow.session import prepare_session
from soukflow.sources.tables import read_fx_rates_csv, read_table


def rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare_session(spark), tables_dir, "fx_rates")


def _converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = raw_event_log(spark, tables_dir)
    state = order_state.order_state_with_flag(log)
    return amounts.amounts_in_ngn(
        amounts.event_money(log), amounts.order_money(state), rates(spark, tables_dir)
    )


def amounts_in_ngn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _converted(spark, tables_dir).select(*amounts.AMOUNT_COLUMNS)


def stale_rate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.stale_rate_usage(_converted(spark, tables_dir))


def daily_revenue_ngn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.daily_revenue_ngn(_converted(spark, tables_dir).filter(F.col("kind") == "order"))


def daily_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.daily_net_revenue(_converted(spark, tables_dir).filter(F.col("kind") != "order"))


def order_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    converted = _converted(spark, tables_dir)
    return fx.order_balance(
        converted.filter(F.col("kind") == "order"), converted.filter(F.col("kind") != "order")
    )


def refund_fx_difference(spark: SparkSession, tables_dir: str, rates_csv: str | None = None) -> DataFrame:
    """Exchange gain or loss on refunds of USD orders; rates come from CSV files where ``rates_csv`` names some."""
    log = raw_event_log(spark, tables_dir)
    refunds = amounts.event_money(log).filter(F.col("kind") == "refund")
    orders = amounts.order_money(order_state.order_state_with_flag(log))
    known = read_fx_rates_csv(spark, rates_csv) if rates_csv else rates(spark, tables_dir)
    return fx.refund_fx_difference(refunds, orders, known)


def fx_rate_daily_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.rate_daily_filled(rates(spark, tables_dir))


def fx_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.rate_gaps(rates(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from soukflow.operators import forecast

    return forecast.daily_revenue_forecast(daily_revenue_ngn(spark, tables_dir))


def refund_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from soukflow.operators import facts, propensity
    from soukflow.plans.vendors import line_items

    landed = landed_live_events(spark, tables_dir)
    log = raw_event_log(spark, tables_dir, landed)
    state = order_state.order_state_with_flag(log)
    converted = amounts.amounts_in_ngn(amounts.event_money(log), amounts.order_money(state), rates(spark, tables_dir))
    line_counts = (
        line_items(spark, tables_dir, live=landed)
        .filter((F.col("kind") == "order") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    features = propensity.order_features(
        converted.filter(F.col("kind") == "order"), state, facts.fact_payments(log), line_counts
    )
    return propensity.refund_propensity(features, facts.fact_refunds(log))
