"""Warehouse-style data work on Spark.

Loads staged CSV, JSON and Parquet files into typed tables with file lineage,
shreds JSON and XML documents into rows, reports through role-based masks and
row policies, audits grants, analyses metering costs and quota thresholds, and
rewrites tables clustered for fast range scans.  Every job is a Spark
DataFrame plan; nothing is collected to the driver.
"""
