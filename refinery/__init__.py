"""Refinery: composable PySpark operators that refine raw delimited deliveries
into clean bronze, silver and gold tables, with profiling, audits and the
statistics behind exploratory charts computed on the cluster."""

__version__ = "0.1.0"
