"""Every job and report, exposed as a function that takes a SparkSession and a folder of extracts.

Use these to run a job in a sandbox and inspect its result. The extracts are never modified, and job
output is written to a new store in the shared folder. The ``sql`` folder contains equivalent queries
in plain SQL.
"""
