"""Structured Streaming jobs: the counting jobs kept current as input arrives.

Every job reads a folder that new Parquet files land in, keeps its progress
in a checkpoint folder, and can be stopped and started again at any time:
a restarted job resumes after the last committed micro-batch, so no input
line is lost or counted twice.
"""
