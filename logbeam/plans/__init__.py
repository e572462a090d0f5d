"""Ready-to-run queries and jobs over a log data folder.

Each function takes a SparkSession and the folder holding the source tables
and returns a lazy DataFrame (jobs run their writes and return a summary).
"""
