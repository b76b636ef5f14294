"""Streaming jobs. Each stores its tables and its checkpoint under one output folder.

By default a job processes all available data, stops, and returns its table; with an ``interval``
it keeps running. When restarted on the same folder, it resumes from its checkpoint. No job uses a
watermark, because events may arrive or be redelivered arbitrarily late and must still be counted
exactly once.
"""
