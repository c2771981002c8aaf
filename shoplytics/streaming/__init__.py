"""Incremental versions of the jobs on Structured Streaming.

Each job reads a folder of delivery files as a stream, keeps its running state in
Spark's state store or in tables it writes per micro-batch (keyed by batch id, so a
replayed batch overwrites rather than adds), and resumes from its checkpoint.
"""
