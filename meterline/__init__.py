"""Analytics for a cab fleet's trip and fare records, built on Spark DataFrames."""
