"""JDBC source tests using the embedded Derby database that ships with Spark. All credentials are fake."""

import traceback
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadbay import Load, LoadSpec, Secrets, read_source
from loadbay.errors import SecretError, SourceError
from loadbay.sources.database import connection_properties, connection_url
from tests.helpers import assert_rows, get_executed_plan

CREDENTIALS = {"username": "made_up_reader", "password": "made-up-password"}
SECRETS = Secrets(vault={"crm": CREDENTIALS}.__getitem__)
NAMED_SECRET = {"secret_provider": "vault", "secret_name": "crm"}


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"

    def seed_table(df):
        df.write.jdbc(url, "items", "overwrite", {"user": CREDENTIALS["username"]})
        return {
            "type": "database",
            "url": url,
            "table": "items",
            "split_column": "id",
            **NAMED_SECRET,
        }

    return seed_table


def test_skewed_ids_are_read_once_into_balanced_partitions(spark, frame, database):
    ids = [
        -(2**63),
        None,
        *range(5_000_000_000, 5_000_002_000),
        *range(7, 200),
        2**63 - 1,
    ]
    df = read_source(
        spark, database(frame("id bigint", *zip(ids))) | {"connections": 4}, SECRETS
    )
    assert_rows(df, zip(ids))
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.3 * len(ids)


@pytest.mark.parametrize("ids", [[], [None], [5] * 20, [1, 2]])
def test_reads_all_rows_with_low_cardinality_split_column(spark, frame, database, ids):
    assert_rows(
        read_source(spark, database(frame("id int", *zip(ids))), SECRETS), zip(ids)
    )


def test_incremental_load_fetches_only_changed_rows(warehouse, frame, database):
    schema = "id bigint, updated_at timestamp_ntz"
    watermark = datetime(2026, 3, 8, 2, 30)
    after_watermark = datetime(2026, 3, 8, 2, 30, 0, 1)
    spec = LoadSpec(
        source=database(frame(schema, (1, watermark), (2, None)))
        | {"changed_column": "updated_at"},
        raw={"table_name": "raw.items", "mode": "append"},
        processed={"table_name": "done.items", "mode": "merge", "merge_keys": ["id"]},
    )
    load = Load(warehouse, spec, SECRETS)
    load.run()
    database(frame(schema, (2, after_watermark), (3, watermark), (4, None)))
    assert "*GreaterThan(updated_at" in get_executed_plan(load.read())
    for _ in range(2):
        load.run()
        assert_rows(load.published(), [(1, watermark), (2, after_watermark)])
        assert load.raw.table.read().count() == 3


def test_ssl_is_enabled_by_default_and_can_be_disabled():
    assert connection_properties(NAMED_SECRET, SECRETS)["ssl"] == "true"
    assert (
        connection_properties(NAMED_SECRET | {"ssl": False}, SECRETS)["ssl"] == "false"
    )


def test_builds_jdbc_url_from_connection_settings():
    settings = {"dialect": "postgresql", "host": "db:5432", "database": "crm"}
    assert connection_url(settings) == "jdbc:postgresql://db:5432/crm"
    with pytest.raises(SourceError, match="lacks dialect"):
        connection_url({"host": "db", "database": "crm"})


def test_fetches_env_secrets_and_raises_on_missing_field_or_provider(monkeypatch):
    monkeypatch.setenv("CRM_LOGIN", '{"username": "made-up"}')
    source = {"secret_provider": "env", "secret_name": "CRM_LOGIN"}
    assert Secrets().fetch(source, "username") == ["made-up"]
    with pytest.raises(SecretError, match="gave no password"):
        Secrets().fetch(source, "password")
    with pytest.raises(SecretError, match="no secret provider vault"):
        Secrets().fetch(NAMED_SECRET, "username")


def test_credentials_are_masked_in_errors(spark, frame, database):
    source = database(frame("id int")) | {"table": f'"{CREDENTIALS["password"]}"'}
    with pytest.raises(SourceError, match=r"\*\*\*") as exc_info:
        read_source(spark, source, SECRETS)
    assert CREDENTIALS["password"] not in "".join(
        traceback.format_exception(exc_info.value)
    )
