"""Declared schemas, table readers, incremental ingestion and exports."""
