"""Remittance analytics on Apache Spark: from raw payment exports to marts, metrics and alerts."""

__version__ = "0.1.0"
