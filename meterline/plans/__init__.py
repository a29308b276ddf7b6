"""Analytical queries: functions that transform trip, fare or ride DataFrames into result DataFrames."""
