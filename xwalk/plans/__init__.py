"""Runnable jobs: each takes a SparkSession and a store root and returns the result DataFrame.

The jobs load the tables they need with explicit schemas and call the
operators with the parameters a typical request would carry.
"""
