"""Operators that prepare text for training language models: each takes and returns DataFrames."""
