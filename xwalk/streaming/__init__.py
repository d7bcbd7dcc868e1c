"""Structured Streaming jobs that keep the crosswalk current as data lands.

Every job uses ``foreachBatch`` and writes its output under a folder named
by the micro-batch id, reading the state the previous micro-batch left.  A
replayed micro-batch (after a failure or restart) rewrites the same result,
so at-least-once delivery becomes an exactly-once effect.
"""
