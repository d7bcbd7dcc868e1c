"""Column expressions shared by the jobs: rules, labels, text and client helpers."""
