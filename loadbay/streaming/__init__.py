"""Micro-batch stream ingestion that neither loses nor duplicates rows on restart or replay."""
