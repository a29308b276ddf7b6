"""Column expressions for wall-clock arithmetic, ride metrics, and validation and anomaly rules."""
