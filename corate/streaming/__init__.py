"""The rating change stream: validation, ingestion, daily rollups and merges."""
