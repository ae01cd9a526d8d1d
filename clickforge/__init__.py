"""Spark-native feature engineering, model training and profiling for news-feed click logs.

The package turns impression logs (an article shown on a device, clicked or not) into
per-impression features, trains and validates a boosted-tree click model on a time-based
holdout, tunes its decision threshold and writes predictions. Every step is a DataFrame
job that Catalyst plans and that scales out with the cluster.

Subpackages:
    sources    declared schemas, readers, ingest with quarantine, prediction sinks
    functions  column expressions (local time, location key, app-id parsing, entropy)
    operators  reusable DataFrame operators (history, exposure gaps, encoders, crosses,
               embeddings, profiling, metrics, boosted trees)
    plans      whole jobs over a folder of input tables, one per report or feature set
    streaming  Structured Streaming versions of ingest, click log and running counts
"""

__version__ = "0.1.0"
