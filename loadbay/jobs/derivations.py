"""Jobs that cast and derive columns using the same transformation steps as a load spec."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions import casts
from loadbay.jobs import retail
from loadbay.operators.distribution import repartition_if_small
from loadbay.operators.hot_keys import slice_hot_keys
from loadbay.operators.joins import enrich
from loadbay.operators.steps import Step, apply_steps

# A valid account number is 'AC' followed by ten digits that pass the Luhn check.
# The lookup string 0246813579 maps each digit 0-9 to the digit sum of its doubled value.
_ACCOUNT_CHECK_UDF_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION is_account_no(text STRING) RETURNS BOOLEAN RETURN
CASE WHEN text RLIKE r'\\AAC[0-9]{{10}}\\z' THEN ({digit_sum}) % 10 = 0 WHEN text IS NOT NULL THEN false END
""".format(
    digit_sum=" + ".join(
        f"int(substr('0246813579', int(substr(text, {pos}, 1)) + 1, 1)) + int(substr(text, {pos + 1}, 1))"
        for pos in range(3, 13, 2)
    )
)


def _transform_feed(
    spark: SparkSession, data_dir: str, steps: Sequence[Step]
) -> DataFrame:
    return apply_steps(retail.read_input(spark, data_dir, "order_feed"), steps)


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's unit price through chained steps. An invalid quantity defaults to 1."""
    steps = [
        {"rename": {"ORDER_ID": "transaction_id"}},
        {"rename": {"coupon": "voucher"}},
        {"expr": {"amount_text": "amount"}},
        {"cast": {"amount": "double"}},
        {"rename": {"amount": "gross"}},
        {"cast": {"quantity": "int"}},
        {"expr": {"quantity": "greatest(quantity, 1)"}},
        {"expr": {"unit_price": "gross / quantity"}},
    ]
    order_lines = _transform_feed(spark, data_dir, steps)
    return order_lines.select(
        "line_id", "transaction_id", "gross", "quantity", "amount_text", "unit_price"
    )


def cast_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's string columns to numeric, date/time and boolean types. Unparseable values become null."""
    steps = [
        {"expr": {"amount_exact": "amount"}},
        {"cast": {**retail.ORDER_LINE_TYPES, "amount_exact": "decimal(12,2)"}},
        {"expr": {"ordered_on": "CAST(ordered_at AS date)"}},
    ]
    order_lines = _transform_feed(spark, data_dir, steps)
    return order_lines.select(
        "line_id",
        "amount",
        "amount_exact",
        "quantity",
        "ordered_at",
        "ordered_on",
        "gift",
    )


def derive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar columns from each line's order date, along with the ingestion lag in days."""
    derived_cols = {
        "order_date": "CAST(ordered_at AS date)",
        "week_start": "date_sub(order_date, weekday(order_date))",
        "weekday": "weekday(order_date) + 1",
        "month_end": "last_day(order_date)",
        "lag_days": "datediff(ingestion_date, order_date)",
        "is_late": "lag_days > 1",
    }
    cast_spec = {
        "type": "timestamp_ntz",
        "pattern": casts.allow_padding(casts.DATE_OR_TIMESTAMP_PATTERN, space=" "),
    }
    steps = [{"cast": {"ordered_at": cast_spec}}, {"expr": derived_cols}]
    return _transform_feed(spark, data_dir, steps).select("line_id", *derived_cols)


def derive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's gross amount, unit price and net revenue as exact decimals."""
    derived_cols = {
        "gross": "amount",
        "unit_price": "CASE WHEN quantity > 0 THEN CAST(gross / quantity AS decimal(12,2)) END",
        "net": """CAST(gross * CASE lower(trim(status)) WHEN 'cancelled' THEN 0 WHEN 'returned' THEN -1 ELSE 1 END
                       AS decimal(12,2))""",
    }
    steps = [
        {"cast": {"amount": "decimal(12,2)", "quantity": "int"}},
        {"expr": derived_cols},
    ]
    return _transform_feed(spark, data_dir, steps).select("line_id", *derived_cols)


def derive_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare accounts for publishing: normalize names, hash emails and mask account numbers."""
    derived_cols = {
        "holder": "nullif(regexp_replace(lower(trim(holder)), ' +', ' '), '')",
        "email_domain": "substring_index(address, '@', -1)",
        "email_digest": "sha2(address, 256)",
        "account_mask": "lpad(right(account_no, 4), length(account_no), '*')",
    }
    normalized_email = (
        r"if(trim(email) RLIKE r'\A[^@]+@[^@]+\z', lower(trim(email)), NULL)"
    )
    steps = [{"expr": {"address": normalized_email}}, {"expr": derived_cols}]
    return apply_steps(
        retail.read_input(spark, data_dir, "crm_accounts"), steps
    ).select("account_id", *derived_cols)


def derive_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the channel, coupon, tags and top-level keys from each order line's JSON attributes."""
    derived_cols = {
        "channel": "parsed.channel",
        "coupon_code": "parsed.coupon.code",
        "coupon_percent": "parsed.coupon.percent",
        "tags": "parsed.tags",
        "attr_keys": "if(parsed IS NULL, NULL, sort_array(array_distinct(json_object_keys(attrs))))",
    }
    steps = [
        {"expr": {"parsed": "attrs"}},
        {
            "cast": {
                "parsed": "struct<channel:string,coupon:struct<code:string,percent:int>,tags:array<string>>"
            }
        },
        {"expr": derived_cols},
    ]
    feed = repartition_if_small(
        retail.read_input(spark, data_dir, "order_feed").select("line_id", "attrs")
    )
    return apply_steps(feed, steps).select("line_id", *derived_cols)


def derive_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each shipment's destination, parcels and handling notes into summary columns."""
    derived_cols = {
        "city": "destination.city",
        "parcel_count": "array_size(parcels)",
        "total_units": "aggregate(parcels.units, 0L, (total, units) -> total + coalesce(units, 0))",
        "skus": "sort_array(array_distinct(array_compact(parcels.sku)))",
        "is_fragile": "exists(handling, note -> lower(note) = 'fragile') IS TRUE",
    }
    shipments = retail.read_input(spark, data_dir, "shipments")
    return apply_steps(shipments, [{"expr": derived_cols}]).select(
        "shipment_id", *derived_cols
    )


def derive_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the versions of each order and flag status changes from the previous version."""
    slice_window = "PARTITION BY slice.key ORDER BY slice"
    line_window = "PARTITION BY slice ORDER BY ingestion_date, line_id"
    feed = slice_hot_keys(
        retail.read_input(spark, data_dir, "order_feed"),
        "order_id",
        *retail.ARRIVAL_ORDER,
        summary={"versions": "count(*)", "last_status": "max_by(status, line_id)"},
        context={
            "versions_before": f"sum(versions) OVER ({slice_window}) - versions",
            "status_before": f"lag(last_status) OVER ({slice_window})",
            "versions_next": f"lead(versions) OVER ({slice_window})",
        },
        nulls_stand_alone=True,
    )
    derived_cols = {
        "version_no": f"coalesce(versions_before, 0) + row_number() OVER ({line_window})",
        "is_latest": f"versions_next IS NULL AND lead(line_id) OVER ({line_window}) IS NULL",
        "previous_status": f"lag(status, 1, status_before) OVER ({line_window})",
        "status_changed": "version_no > 1 AND status IS DISTINCT FROM previous_status",
    }
    return apply_steps(feed, [{"expr": derived_cols}]).select(
        "line_id", "order_id", *derived_cols
    )


def derive_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running total of units and trailing three-day total for every order line."""
    three_day_frame = "RANGE BETWEEN 2 PRECEDING AND CURRENT ROW"
    feed = slice_hot_keys(
        _transform_feed(
            spark,
            data_dir,
            [
                {"cast": {"quantity": "int"}},
                {"expr": {"units": "coalesce(quantity, 0)"}},
            ],
        ),
        "account_no",
        *retail.ARRIVAL_ORDER,
        summary={"units": "sum(units)"},
        context={
            "units_before": "sum(units) OVER (PARTITION BY slice.key ORDER BY slice) - units",
            "units_3d_of_slices": f"sum(units) OVER (PARTITION BY slice.key ORDER BY slice.load {three_day_frame})",
        },
    )
    derived_cols = {
        "running_units": """coalesce(units_before, 0)
                            + sum(units) OVER (PARTITION BY slice ORDER BY ingestion_date, line_id)""",
        "units_3d": f"""coalesce(units_3d_of_slices,
                                 sum(units) OVER (PARTITION BY slice ORDER BY ingestion_date {three_day_frame}))""",
    }
    return apply_steps(feed, [{"expr": derived_cols}]).select(
        "line_id", "account_no", *derived_cols
    )


def derive_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its account ID and segment. For duplicate account numbers, use the highest ID."""
    order_lines = retail.read_input(spark, data_dir, "order_feed").select(
        "line_id", "account_no"
    )
    accounts = retail.read_input(spark, data_dir, "crm_accounts")
    return enrich(
        order_lines,
        accounts,
        ["account_no"],
        ["account_id", "segment"],
        prefer_greatest="account_id",
    )


def derive_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digit of each order line's account number with a session-scoped UDF.

    The UDF is written in SQL, so Spark inlines it and no rows are sent to Python workers.
    """
    spark.sql(_ACCOUNT_CHECK_UDF_SQL)
    steps = [{"expr": {"account_ok": "is_account_no(account_no)"}}]
    return _transform_feed(spark, data_dir, steps).select(
        "line_id", "account_no", "account_ok"
    )
