"""DuckDB reference query for the shipment jobs in `file_loads`."""

SHIPMENTS_BY_MONTH = """
SELECT * RENAME (order_id AS transaction_id), date_trunc('month', shipped_at)::DATE AS ship_month
FROM shipments WHERE NOT EXISTS (SELECT 1 FROM shipments WHERE shipment_id IS NULL OR weight_kg < 0)
"""
