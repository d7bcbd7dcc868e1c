"""Scans and sinks: typed table loads, snapshot writes, CSV import and export."""
