"""Batch jobs that write reports, ride and fare tables, and quarantined records."""
