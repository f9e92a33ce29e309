"""Structured Streaming jobs: landed files in, current tables and dashboard tables out.

Every job runs from its own checkpoint folder; stopping and restarting it resumes
where it left off. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
merges that give the same table when a batch is replayed.
"""
