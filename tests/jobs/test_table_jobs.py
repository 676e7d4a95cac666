"""Tests for table jobs whose expected results cannot be expressed as a single SQL statement."""

from bisect import bisect_left, bisect_right
from collections import Counter

from loadbay import Ledger
from loadbay.jobs import (
    checks,
    file_loads,
    file_loads_sql,
    order_loads,
    profiles,
    retail,
    spec_runs,
    table_writes,
)
from loadbay.jobs.merges import concurrent_table_writers
from loadbay.jobs.merges_sql import ORDERS_WITH_LATEST_LINES
from loadbay.jobs.retail_sql import LINES_CTE, ORDER_FIELDS
from loadbay.plans.ledger import state_report
from loadbay.tables import writes
from loadbay.tables.parquet_table import ParquetTable
from tests import brute_force
from tests.helpers import assert_rows


def test_daily_merges_match_sequential_reference(spark, warehouse, data):
    expected = data.rows("FROM order_book")
    statuses = []
    for (day,) in data.rows(
        "SELECT DISTINCT ingestion_date FROM order_feed ORDER BY 1"
    ):
        batch = data.rows(
            f"WITH {LINES_CTE} SELECT {ORDER_FIELDS} FROM lines WHERE ingestion_date = '{day}'"
        )
        merged = brute_force.merge(expected, batch)
        statuses.append(
            (f"curated.orders/{day}", "failed" if merged is None else "completed")
        )
        expected = merged or expected
    assert_rows(
        order_loads.ingest_daily_merges(spark, data.folder, warehouse), expected
    )
    assert_rows(
        state_report(Ledger(warehouse).entries()).select("path", "status"), statuses
    )
    landed_df = warehouse.table("landing.order_feed").read_as("line_id bigint")
    data.assert_matches(landed_df, "SELECT line_id FROM order_feed")


def test_each_spec_reports_status_failed_stage_and_row_counts(spark, usual):
    sources = (
        "account_mirror",
        "crm_accounts",
        "order_feed",
        "shipments",
        "(SELECT unnest(parcels) FROM shipments)",
    )
    mirror, accounts, feed, shipments, parcels = (
        usual.rows(f"SELECT count(*) FROM {source}")[0][0] for source in sources
    )
    expected_outcomes = {
        "accounts_archive": (None, mirror, mirror),
        "accounts_credit": ("validation", accounts, 0),
        "accounts_daily": (None, accounts, accounts),
        "accounts_rating": ("validation", mirror, 0),
        "accounts_sync": ("write", mirror, 0),
        "accounts_trade": ("transform", accounts, 0),
        "carriers": ("config", 0, 0),
        "orders_history": (None, feed, feed),
        "parcels": (None, shipments, parcels),
        "shipments_copy": (None, shipments, shipments),
        "shipments_draft": ("config", 0, 0),
        "shipments_keyed": ("validation", shipments, 0),
        "shipments_legacy": ("schema", shipments, 0),
        "vouchers": ("source", 0, 0),
        "weights": ("config", 0, 0),
    }
    assert_rows(
        spec_runs.run_spec_folder(spark, usual.folder).selectExpr(
            "* EXCEPT (error)", "error IS NULL"
        ),
        [
            (
                f"specs/{name}.yml",
                "failed" if stage else "completed",
                stage,
                *row_counts,
                stage is None,
            )
            for name, (stage, *row_counts) in expected_outcomes.items()
        ],
    )


def test_second_run_retries_only_failed_specs(spark, warehouse, usual):
    first_run = spec_runs.rerun_changed_specs(spark, usual.folder, warehouse)
    usual.assert_matches(
        first_run.drop("status"),
        """SELECT config_path, sha256(body) AS hash,
                  CASE WHEN path IS NULL THEN 'new' WHEN run_log.hash <> sha256(body) THEN 'changed'
                       WHEN status = 'completed' THEN 'unchanged' WHEN status = 'failed' THEN 'failed'
                       ELSE 'interrupted' END AS reason, reason <> 'unchanged' AS ran
           FROM load_specs LEFT JOIN run_log ON path = config_path
           QUALIFY row_number() OVER (PARTITION BY config_path ORDER BY recorded_at DESC, entry_id DESC) = 1""",
    )
    for skipped in first_run.filter("NOT ran").collect():
        assert not warehouse.table(
            skipped.config_path.replace("specs/", "landing.").removesuffix(".yml")
        ).exists()
    second_run = spec_runs.rerun_changed_specs(spark, usual.folder, warehouse)
    expected = first_run.selectExpr("config_path", "status = 'failed'", "status")
    assert_rows(second_run.select("config_path", "ran", "status"), expected)


def test_shipment_schema(spark, usual):
    report = checks.check_schema(spark, usual.folder).collect()
    results_by_column = {
        row.column_name: (row.found_type, row.verdict) for row in report
    }
    assert results_by_column == {
        "shipment_id": ("bigint", "ok"),
        "order_id": ("string", "ok"),
        "Carrier": (None, "missing"),
        "weight_kg": ("double", "mismatch"),
        "shipped_at": ("timestamp_ntz", "mismatch"),
        "handling": ("array<string>", "ok"),
        "destination": ("struct<city:string,postcode:string>", "mismatch"),
        "tracking_no": (None, "missing"),
    }


def test_one_negative_weight_rejects_entire_shipment_batch(
    spark, warehouse, usual, tmp_path
):
    export_sql = (
        "FROM shipments UNION ALL BY NAME SELECT 0 AS shipment_id, -0.5 AS weight_kg"
    )
    usual.database.sql(export_sql).write_parquet(str(tmp_path / "shipments.parquet"))
    result = file_loads.ingest_parquet_shipments(spark, str(tmp_path), warehouse)
    usual.assert_matches(result, f"{file_loads_sql.SHIPMENTS_BY_MONTH} LIMIT 0")
    assert warehouse.table("landing.shipments").read().count() == len(
        usual.rows(export_sql)
    )


def test_union_returns_only_feed_when_order_book_is_missing(spark, usual, tmp_path):
    usual.database.sql("FROM order_feed").write_parquet(
        str(tmp_path / "order_feed.parquet")
    )
    result = table_writes.evolve_union(spark, str(tmp_path))
    usual.assert_matches(
        result, f"WITH {LINES_CTE} SELECT {', '.join(result.columns)} FROM lines"
    )
    assert "note" not in result.columns


def test_repartition_colocates_account_rows_and_uses_all_partitions(spark, usual):
    result = table_writes.repartition_by(spark, usual.folder)
    usual.assert_matches(
        result.drop("share_no"),
        "SELECT account_no, count(*) AS row_count FROM order_feed GROUP BY 1",
    )
    account_counts = Counter(row.share_no for row in result.collect())
    assert (
        sorted(account_counts) == list(range(16))
        and max(account_counts.values()) < account_counts.total() / 4
    )


def test_compaction_preserves_all_rows(spark, warehouse, odd):
    table = warehouse.table("landing.order_feed", ["ingestion_date"])
    fragmented_df = retail.read_input(spark, odd.folder, "order_feed").repartition(4)
    writes.create(table, fragmented_df, clustered_by=["ingestion_date"])
    odd.assert_matches(
        table_writes.compact_order_lines(table),
        """SELECT ingestion_date, count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines,
                  coalesce(sum(length(note)), 0) AS note_chars, 4 AS files_before, 1 AS files_after
           FROM order_feed GROUP BY 1""",
    )


def test_distinct_estimates_are_within_five_percent(spark, data):
    result = profiles.profile_columns_approx(spark, data.folder).collect()
    exact_counts = {
        (name, day): counts
        for name, day, *counts in data.rows(
            """SELECT name, ingestion_date, count(*), count(*) - count(value), count(DISTINCT value)
               FROM order_feed UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (line_id, ingestion_date))))
               GROUP BY name, ROLLUP (ingestion_date)"""
        )
    }
    assert_rows(
        [row[:4] for row in result],
        [(*key, *counts[:2]) for key, counts in exact_counts.items()],
    )
    for row in result:
        distinct_count = exact_counts[row[:2]][2]
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_percentile_estimates_are_input_values_within_rank_tolerance(spark, data):
    sorted_amounts_sql = "SELECT currency, list(amount ORDER BY amount) FROM lines WHERE isfinite(amount) GROUP BY 1"
    amounts = dict(data.rows(f"WITH {LINES_CTE} {sorted_amounts_sql}"))
    result = profiles.profile_amount_quantiles(spark, data.folder).collect()
    assert_rows(
        [row[:3] for row in result],
        [(c, p, len(amounts[c])) for c in amounts for p in (1, 25, 50, 75, 99)],
    )
    for currency, percentile, count, estimate in result:
        ranks = range(
            bisect_left(amounts[currency], estimate) + 1,
            bisect_right(amounts[currency], estimate) + 1,
        )
        assert any(
            abs(rank - count * percentile / 100) <= count / 1000 + 1 for rank in ranks
        )


def test_concurrent_writer_batches_are_merged_in_one_rewrite(
    spark, warehouse, data, monkeypatch
):
    rewritten_tables = []
    original_replace = ParquetTable.replace

    def spy_replace(table, df, **kwargs):
        rewritten_tables.append(table.name)
        original_replace(table, df, **kwargs)

    monkeypatch.setattr(ParquetTable, "replace", spy_replace)
    data.assert_matches(
        concurrent_table_writers(spark, data.folder, warehouse),
        ORDERS_WITH_LATEST_LINES,
    )
    assert len(rewritten_tables) == (1 if data.rows("FROM order_feed LIMIT 1") else 0)
