"""xwalk: a crosswalk store on Spark.

A crosswalk maps free-text source values to standard target codes in five
business domains.  This package keeps that store as Parquet tables and offers
its whole life cycle as DataFrame jobs: validating and importing CSV feeds with
per-record outcomes and batch lineage, searching and listing, bulk edits,
soft delete and restore, a before/after audit log with undo, session tracking
from an API request log, and activity reports.  Streaming variants keep the
import, the session table and the daily audit counts current as data lands.
"""

__version__ = "0.1.0"
