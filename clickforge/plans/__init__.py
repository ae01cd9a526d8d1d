"""Whole jobs over a folder of input tables. Each job function takes ``(spark, base_dir)``
and returns a DataFrame; SQL constants beside a job state the same result in plain SQL
over the raw tables and serve as its test."""
