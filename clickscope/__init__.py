"""clickscope: behavioural analytics for online-shop clickstreams on Apache Spark.

The package cleans raw event exports, derives per-user activity features,
segments shoppers with k-means, profiles the segments, rebalances rare
purchase labels, trains and applies purchase classifiers, and reports
evaluation metrics and curves as DataFrames, in batch or as restartable
Structured Streaming jobs.

Layout:
    sources/    readers and writers for event exports, parameter tables, profiles
    functions/  Column-level building blocks (parsing, sanitising, linear algebra)
    operators/  DataFrame -> DataFrame operators (features, scaling, k-means, ...)
    plans/      end-to-end jobs over a folder of input tables: (spark, folder) -> DataFrame
    streaming/  restartable streaming forms of the ingest, scoring and training jobs
"""

__version__ = "0.1.0"
