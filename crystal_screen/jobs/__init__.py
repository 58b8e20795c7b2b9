"""Batch jobs. Each takes its inputs and an output directory, and commits its results there atomically.

Rerunning a job overwrites its results: ``OutputFolder(spark, output_dir).current()`` always points to
the directory of the last successful run.
"""
