"""Runnable jobs: each reads the landed input tables from a data folder and
returns the resulting DataFrame (nothing is collected).  Jobs that publish
tables write them under the session's shared checkpoint folder.

SQL constants beside a job state the same result in plain SQL over the input
tables (as views named after them); the test suite checks each job against them.
"""
