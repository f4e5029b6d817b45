"""Parquet table storage that lets jobs be safely rerun after a failure at any point."""
