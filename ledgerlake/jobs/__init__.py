"""Runnable jobs: each takes a SparkSession and the folder holding the source Parquet tables
(`<dir>/<table>.parquet`) and returns its result as a DataFrame. Jobs that store tables write
them into a fresh folder under the session's checkpoint location."""
