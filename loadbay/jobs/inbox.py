"""Pre-load reports on delivered files and the state of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs import retail
from loadbay.jobs.file_scans import RESELLER_COLUMNS
from loadbay.operators.files import daily_arrivals, fingerprint, resent_files
from loadbay.plans.ledger import failure_report, plan_inputs, state_report
from loadbay.sources.csv_files import header_drift, count_record_defects
from loadbay.sources.encrypted import decrypt_files


def plan_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the next run must load each inbox file, and why."""
    files_df = fingerprint(retail.read_input(spark, data_dir, "drop_files"))
    plan_df = plan_inputs(files_df, retail.read_input(spark, data_dir, "run_log"))
    return plan_df.select("path", "feed", "hash", "size_bytes", "reason", "due")


def run_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current state of each spec and file in the run log, with its attempt count since the last success."""
    return state_report(retail.read_input(spark, data_dir, "run_log"))


def run_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run log failures by error type, with counts of affected and still-failing inputs."""
    return failure_report(retail.read_input(spark, data_dir, "run_log"))


def check_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily deliveries per feed, flagging missed days and volume anomalies that row-level rules can't detect."""
    return daily_arrivals(
        retail.read_input(spark, data_dir, "drop_files"), "feed", "modified_at"
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a feed redelivered under a different name, which would create duplicate rows if appended."""
    resent_df = resent_files(
        retail.read_input(spark, data_dir, "drop_files"), ["feed"], "modified_at"
    )
    return resent_df.select("path", "feed", "original_path", "size_bytes")


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reseller file's header with the expected columns. Only missing columns fail the check."""
    drift_df = header_drift(
        retail.read_inbox_files(spark, data_dir, "resellers"), RESELLER_COLUMNS
    )
    return drift_df.withColumn("passed", F.size("missing") == 0)


def audit_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each order file that a load would silently pad with nulls, truncate or duplicate."""
    return count_record_defects(retail.read_inbox_files(spark, data_dir, "orders"))


def audit_encrypted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each encrypted file can be decrypted and, if so, its encryption timestamp and plaintext size."""
    files_df, keys_df = (
        retail.read_input(spark, data_dir, name)
        for name in ("sealed_files", "file_keys")
    )
    plaintext_size = F.octet_length("content").cast("bigint").alias("plain_bytes")
    return decrypt_files(files_df, keys_df).select(
        "path", "key_name", "verdict", "sealed_at", plaintext_size
    )
