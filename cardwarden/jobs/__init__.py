"""Batch jobs that write to the warehouse, orchestrated by ``daily.run_daily``."""
