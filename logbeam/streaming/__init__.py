"""Structured Streaming jobs over arriving log rows.

All streams read files with a fixed schema, keep progress in a checkpoint
folder and write through exactly-once sinks (the file sink's commit log, or
batch folders keyed by micro-batch id that a replay overwrites), so a job
stopped at any point resumes without losses or repeats.
"""
