"""CSV deliveries: typed rows, and broken records set aside with their raw text.

Files have a header, by whose names columns are matched. An empty field is null, a quoted
empty one is empty text, quotes inside text are doubled, and text may hold line breaks. A
record with a wrong number of fields, or a field that doesn't fit its type, is broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# No text holds this character, so only fields that are really empty read as null.
_NULL = "\u0000"
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "nullValue": _NULL, "emptyValue": ""}


def read_delivery(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows in ``schema``, broken records as (record), their raw text) of the CSV files at ``path``.

    Columns are matched by header name; those that ``schema`` doesn't name are left out, and
    those that the files lack are null.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    types = {f.name: f.dataType for f in schema.fields}
    stored = T.StructType([*[T.StructField(n, types.get(n, T.StringType())) for n in names], T.StructField("__broken", T.StringType())])
    # Every field is parsed, whatever a job selects, so that a record is broken for all jobs or none.
    read = spark.read.options(**CSV_OPTIONS, columnPruning=False, columnNameOfCorruptRecord="__broken").schema(stored).csv(path)
    typed = [F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    # Spark reads the raw text only together with another column, so the filter names one.
    broken = F.col("__broken").isNotNull() & (F.length(F.coalesce(F.col(names[0]).cast("string"), F.lit(""))) >= 0)
    return read.where("__broken is null").select(*typed), read.where(broken).select(F.col("__broken").alias("record"))
