import json
from contextlib import suppress

import pyarrow.parquet as pq

from loadbay.jobs.shop_documents import load_listings


def test_each_listing_is_loaded_or_rejected(spark, warehouse, data_root):
    source = pq.read_table(
        data_root / "sf0.01" / "shop_documents.parquet",
        filters=[("collection", "=", "listings")],
    )
    documents = dict.fromkeys(source["document_id"].to_pylist())
    for row in source.to_pylist():
        with suppress(ValueError):
            documents[row["document_id"]] = json.loads(row["body"] or "")

    listings = load_listings(spark, str(data_root / "sf0.01"), warehouse).collect()
    rejected_ids = [
        int(row.path)
        for row in warehouse.table("landing.listings_rejects").read().collect()
    ]
    assert sorted(rejected_ids) == sorted(
        key for key, document in documents.items() if not isinstance(document, dict)
    )
    assert sorted(rejected_ids + [row.document_id for row in listings]) == sorted(
        documents
    )
    for row in listings:
        price, active = map(documents[row.document_id].get, ["price", "active"])
        assert row.price == (float(price) if type(price) in (int, float) else None)
        assert row.active == (active if isinstance(active, bool) else None)
