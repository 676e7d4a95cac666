"""Variants of the retail test dataset, with DuckDB views over their tables."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.helpers import assert_rows

# The non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "order_feed": {"line_id", "ingestion_date"},
    "order_book": set(),
    "drop_files": {"path", "feed", "modified_at", "content"},
    "sealed_files": {"path", "modified_at", "token"},
    "file_keys": {"key_name", "encryption_key"},
    "crm_accounts": {"account_id"},
    "account_mirror": {"account_id"},
    "shipments": {"shipment_id"},
    "stock_messages": {"message_id", "shard", "sent_at"},
    "api_pages": {"fetch_id", "export_no", "page_token", "http_status", "fetched_at"},
    "load_specs": {"config_path", "body"},
    "run_log": {"entry_id", "path", "hash", "status", "recorded_at"},
}

# Synthetic hot keys and edge-case values. `lot` is the row's hash bucket, from 0 to 89.
_EDGE_CASE_VALUES = {
    "order_feed": {
        "order_id": """CASE WHEN day(ingestion_date) IN (1, 6, 9) THEN order_id
                            WHEN lot < 45 AND day(ingestion_date) <> 3 THEN if(day(ingestion_date) = 2, 'NEW', 'HOT')
                            WHEN lot < 50 THEN NULL ELSE order_id END""",
        "account_no": "CASE WHEN lot % 3 = 0 THEN 'AC0000000018' WHEN lot % 3 = 1 THEN account_no END",
        "store_code": "coalesce(['a/b', '', repeat('é', 200), '__HIVE_DEFAULT_PARTITION__'][lot], store_code)",
        "amount": "coalesce(['NaN', 'Infinity', '1d', '0x10', '-0.0', '.5', '1e2', '2.675'][lot], amount)",
        "attrs": """coalesce(['{}', '[]', '{"channel":1} x', '{"channel":5,"coupon":"x","tags":{},"Tags":null}',
                              '{"coupon":{"code":"é","percent":1.0},"tags":[]}'][lot], attrs)""",
    },
    "order_book": {
        "transaction_id": "if(lot < 30, 'HOT', transaction_id)",
        "amount": "coalesce(['NaN', 'Infinity', '0'][lot % 30]::DOUBLE, amount)",
    },
    "crm_accounts": {"account_no": "if(lot < 30, 'AC0000000018', account_no)"},
    "stock_messages": {
        "payload": """coalesce(['', '{"sku":"a"} x', '{"store_code":7,"sku":"a","on_hand":1,"counted_at":"x"}',
                                '{"store_code":"","sku":"","on_hand":"1","counted_at":"2026-03-08 02:30:00"}',
                                '{"store_code":"","sku":"","on_hand":0,"counted_at":"2026-03-08 02:30:00"}'][lot % 15],
                               payload)"""
    },
    "run_log": {"path": "if(lot < 30, 'inbox/hot.csv', path)"},
}


@dataclass(frozen=True)
class Dataset:
    folder: str
    database: duckdb.DuckDBPyConnection

    @classmethod
    def at(cls, data_dir: Path) -> Dataset:
        connection = duckdb.connect()
        for name in REQUIRED_COLUMNS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return cls(str(data_dir), connection)

    def rows(self, sql: str) -> list[tuple]:
        return self.database.sql(sql).fetchall()

    def files(self, feed: str) -> dict[str, bytes]:
        return dict(
            self.rows(f"SELECT path, content FROM drop_files WHERE feed = '{feed}'")
        )

    def assert_matches(self, result: DataFrame, sql: str) -> None:
        assert result.columns == self.database.sql(sql).columns
        assert_rows(result, self.rows(sql))

    def emptied(self, output_dir: Path) -> Dataset:
        for name in REQUIRED_COLUMNS:
            self.database.sql(f"SELECT * FROM {name} LIMIT 0").write_parquet(
                str(output_dir / f"{name}.parquet")
            )
        return Dataset.at(output_dir)

    def made_odd(self, output_dir: Path) -> Dataset:
        """Return a copy of the dataset with hot keys, edge-case values, and nulls injected into nullable columns."""
        for name, required_columns in REQUIRED_COLUMNS.items():
            select_exprs = []
            for index, column in enumerate(self.database.table(name).columns):
                expr = _EDGE_CASE_VALUES.get(name, {}).get(column, column)
                if column not in required_columns and (name, column) != (
                    "order_feed",
                    "order_id",
                ):
                    expr = f"if(lot = {89 - index}, NULL, {expr})"
                select_exprs.append(f"{expr} AS {column}")
            bucketed_sql = f"SELECT *, (hash(whole_row) % 90)::INTEGER AS lot FROM {name} AS whole_row"
            edge_case_rows = self.database.sql(
                f"SELECT {', '.join(select_exprs)} FROM ({bucketed_sql})"
            )
            edge_case_rows.write_parquet(str(output_dir / f"{name}.parquet"))
        return Dataset.at(output_dir)
