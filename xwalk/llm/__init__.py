"""Operators that prepare a text corpus for training language models, each on Spark DataFrames."""
