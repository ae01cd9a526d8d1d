"""Declared schemas, table readers, ingest with quarantine and prediction sinks."""
