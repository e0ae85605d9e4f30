"""DataFrame -> DataFrame steps of the ingestion jobs."""
