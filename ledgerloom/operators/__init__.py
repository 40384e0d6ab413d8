"""Reusable DataFrame → DataFrame operators: keys, joins, profiling, checks, history, sketches."""
