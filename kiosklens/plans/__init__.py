"""Batch jobs that take DataFrames and paths, write outputs, then read them back and return them.

An ``output`` directory holds one run's results and must not already contain them; the scheduled
daily and weekly jobs create a subdirectory per run. Persistent tables, such as the warehouse,
are passed as separate arguments.
"""
