"""Models fitted to ride data: tariffs, clustering, prediction and anomaly scoring."""
