"""Structured Streaming pipelines: live bars, news ingest and alerts, signal board and scan.

Every pipeline reads files as they land, keeps its progress in a checkpoint folder and
writes either through Spark's exactly-once file sink or through ``foreachBatch`` writes
keyed by batch id, so a restart after a failure never loses or repeats output.
"""
