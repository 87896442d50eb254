"""Restartable streaming forms of the ingest, scoring, profiling and online-training jobs.

The export is read with Structured Streaming's file source. Each micro-batch
holds whole chunks (a chunk never spans input files), and every write is
idempotent per chunk -- dynamic partition overwrite keyed by ``batch_id``,
or a model version keyed by its number -- so the at-least-once
``foreachBatch`` sink yields exactly-once tables, and a stopped job resumes
from its checkpoint.
"""
