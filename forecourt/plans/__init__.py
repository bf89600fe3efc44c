"""The batch and serving layers: ingest, daily views, uploads, merges and the dashboard."""
