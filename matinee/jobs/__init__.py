"""Batch jobs. Each takes its input and output locations, writes its tables and returns its result.

Rerunning a job overwrites its tables, and a failed job leaves each of them unchanged.
"""
