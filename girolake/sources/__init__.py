"""Raw data ingestion: schemas, extract readers and CSV landing for the three sources."""
