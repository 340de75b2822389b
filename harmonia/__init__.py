"""Spark-native ingestion, profiling, cleaning and harmonisation of master data.

Every job is a lazy DataFrame transformation that Catalyst plans; only
control rows, CSV headers, bounded file lists and observed metrics ever
reach the Spark driver.
"""

__version__ = "0.1.0"
