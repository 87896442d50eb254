"""End-to-end jobs over a folder of input tables.

Each public job takes ``(spark, folder)`` -- the folder holding
``shop_events.parquet`` and the other input tables -- and returns a
DataFrame. Jobs that must leave tables behind (feature store, enriched
table, parameter versions, profile CSV) write them under the session's
shared working folder (see ``clickscope.session.job_dir``).
"""
