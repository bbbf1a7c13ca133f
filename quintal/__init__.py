"""Quintal: Spark jobs that ingest, clean, analyse and forecast farm-market price quotes."""
