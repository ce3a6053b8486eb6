"""Jobs over plans, subscriptions and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import billing as ops
from verdant.sources import read_table


def plan_features_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_features(read_table(spark, root, "subscription_plans"))


def manager_gate_job(spark: SparkSession, root: str, as_of_date: str = "2026-01-15") -> DataFrame:
    return ops.manager_gate(read_table(spark, root, "nurseries"),
                            read_table(spark, root, "user_subscriptions"), as_of_date)


def trial_provision_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.trial_provision(read_table(spark, root, "nurseries"),
                               read_table(spark, root, "user_subscriptions"),
                               read_table(spark, root, "subscription_plans"))


def subscription_renew_job(spark: SparkSession, root: str, today: str = "2026-01-15") -> DataFrame:
    return ops.subscription_renew(read_table(spark, root, "user_subscriptions"),
                                  read_table(spark, root, "subscription_plans"), today)


def subscription_sweep_job(spark: SparkSession, root: str, today: str = "2026-01-15") -> DataFrame:
    return ops.subscription_sweep(read_table(spark, root, "user_subscriptions"),
                                  read_table(spark, root, "subscription_plans"), today)


def subscription_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Charges are the subscription payments on record, replayed through the rules."""
    charges = (read_table(spark, root, "payments")
               .filter(F.col("payment_for") == "SUBSCRIPTION")
               .select("payment_id", "amount", "payment_method", "provider"))
    return ops.subscription_payments(charges)


def payment_capture_job(spark: SparkSession, root: str) -> DataFrame:
    payments = read_table(spark, root, "payments")
    return ops.payment_capture(payments, ops.capture_events(payments))


def payment_retry_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_retry_dedup(read_table(spark, root, "payments"))


def renewal_chain_job(spark: SparkSession, root: str, until: str = "2026-12-31") -> DataFrame:
    return ops.renewal_chain(read_table(spark, root, "user_subscriptions"), until)


def latest_payment_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_payment(read_table(spark, root, "user_subscriptions"),
                              read_table(spark, root, "subscription_plans"),
                              read_table(spark, root, "payments"))


def plan_quota_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.plan_quota_usage(read_table(spark, root, "market_ads"),
                                read_table(spark, root, "nurseries"),
                                read_table(spark, root, "user_subscriptions"),
                                read_table(spark, root, "subscription_plans"))


def subscription_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly subscription revenue per plan from successful payments."""
    return ops.subscription_revenue(read_table(spark, root, "payments"),
                                    read_table(spark, root, "user_subscriptions"),
                                    read_table(spark, root, "subscription_plans"))


def subscription_churn_job(spark: SparkSession, root: str, until: str = "2026-12-31") -> DataFrame:
    """Subscriptions started, cancelled, expired and active at month end, per plan and month."""
    return ops.subscription_churn(read_table(spark, root, "user_subscriptions"), until)


def manager_quota_usage_job(spark: SparkSession, root: str, day: str = "2026-01-15") -> DataFrame:
    """Nurseries' managers against the number their plans allow."""
    return ops.manager_quota_usage(read_table(spark, root, "nurseries"), read_table(spark, root, "quotations"),
                                   read_table(spark, root, "user_subscriptions"),
                                   read_table(spark, root, "subscription_plans"), day)
