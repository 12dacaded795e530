"""End-to-end jobs, from raw input to output tables.

A job takes DataFrames and an output folder, writes one table per result under that folder, overwriting
any previous output, and returns the tables by name. ``python -m lexigrade`` runs the jobs on files.
"""
