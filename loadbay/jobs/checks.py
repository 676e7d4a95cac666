"""Data quality reports that show validation results without failing a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.folders import materialize
from loadbay.frames import create_small_dataframe
from loadbay.functions.casts import is_finite
from loadbay.jobs import retail
from loadbay.operators.joins import lookup
from loadbay.operators.quantiles import exact_percentiles
from loadbay.operators.rules import mark_blocking, rule_report
from loadbay.operators.schemas import compare_schema

_EXPECTED_SHIPMENT_SCHEMA = {
    "shipment_id": "bigint",
    "order_id": "string",
    "Carrier": "string",
    "weight_kg": "float",
    "shipped_at": "date",
    "handling": "array<string>",
    "destination": "struct<city:string,postcode:int>",
    "tracking_no": "string",
}
_CANDIDATE_KEYS = [
    ["line_id"],
    ["order_id"],
    ["ingestion_date", "order_id"],
    ["account_no", "ordered_at"],
]
_ORDER_CONDITIONS = [
    {"name": "positive_amount", "custom": "amount > 0"},
    {
        "name": "known_status",
        "custom": "status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'returned')",
    },
    {"name": "currency_code", "custom": r"currency RLIKE r'\A[A-Z]{3}\z'"},
    {"name": "large_has_account", "custom": "amount < 1000 OR account_no IS NOT NULL"},
]


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the schema of the shipments export with the expected schema."""
    results = compare_schema(
        retail.read_input(spark, data_dir, "shipments").schema,
        _EXPECTED_SHIPMENT_SCHEMA,
    )
    return create_small_dataframe(
        spark,
        results,
        "column_name string, expected_type string, found_type string, verdict string",
    )


def check_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the shipments export."""
    shipments = retail.read_input(spark, data_dir, "shipments")
    return rule_report(shipments, [{"non_null": shipments.columns}]).select(
        "subject", "violations", "passed"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate values and affected rows for each candidate key of the order feed."""
    report = rule_report(
        retail.read_input(spark, data_dir, "order_feed"),
        [{"unique": key} for key in _CANDIDATE_KEYS],
    )
    return report.select("subject", "violations", "rows_involved", "passed")


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business rule, count the stored orders that violate it and those for which it evaluates to null."""
    report = rule_report(
        retail.read_input(spark, data_dir, "order_book"), _ORDER_CONDITIONS
    )
    return report.select("subject", "violations", "undecided", "passed")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all order rules and a maximum amount rule on each daily batch, flagging the rule that blocks it."""
    rules = [*retail.ORDER_RULES, {"custom": "amount <= 1000000"}]
    group_cols = ["ingestion_date"]
    report = mark_blocking(
        rule_report(retail.read_order_lines(spark, data_dir), rules, group_cols),
        group_cols,
    )
    return report.select(
        "ingestion_date", "rule_no", "kind", "violations", "passed", "blocks"
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's account numbers missing from the account table, with their line counts and date ranges."""
    referenced_accounts = (
        retail.read_input(spark, data_dir, "order_feed")
        .filter(F.col("account_no").isNotNull())
        .groupBy("account_no")
        .agg(
            F.count("*").alias("line_count"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
    )
    known_accounts = (
        retail.read_input(spark, data_dir, "crm_accounts")
        .select("account_no")
        .distinct()
    )
    return referenced_accounts.join(known_accounts, "account_no", "left_anti")


def check_history_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming amounts outside the 1st to 99th percentile of historical orders, per day and currency."""
    amount = F.col("amount")
    history = retail.read_input(spark, data_dir, "order_book").filter(
        F.col("currency").isNotNull() & is_finite(amount)
    )
    # Materialize the bounds so Spark knows their size and broadcasts them if possible instead of shuffling the feed.
    bounds = materialize(
        exact_percentiles(
            history, "currency", "amount", {"lower_bound": 1, "upper_bound": 99}
        )
    )
    return (
        lookup(retail.read_order_lines(spark, data_dir), bounds, ["currency"])
        .groupBy("ingestion_date", "currency", "lower_bound", "upper_bound")
        .agg(
            F.count(amount).alias("checked"),
            F.count_if(
                ~amount.between(F.col("lower_bound"), F.col("upper_bound"))
            ).alias("violations"),
        )
    )
