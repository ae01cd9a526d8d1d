"""Profiling operators: value counts, column profiles, density histograms and kernel
density curves, each returning a small DataFrame instead of a chart."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.operators.quantiles import interpolated_quantiles


SPARK_TYPE_NAMES = {
    T.StringType: "string", T.IntegerType: "int", T.LongType: "long", T.DoubleType: "double",
    T.FloatType: "float", T.ShortType: "short", T.ByteType: "byte", T.BooleanType: "boolean",
    T.DateType: "date", T.TimestampType: "timestamp",
}


def type_name(data_type: T.DataType) -> str:
    return SPARK_TYPE_NAMES.get(type(data_type), data_type.simpleString())


def value_counts(frame: DataFrame, column: str, source: str) -> DataFrame:
    """(source, value, rows) over non-null values; value as text."""
    return (frame.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "value", "rows"))


def column_profile(frame: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, rows, non_null): one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(frame.schema.fields)]
    stats = frame.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                 F.lit(type_name(f.dataType)).alias("data_type"),
                                 F.col(f"__nn{i}").alias("non_null"))
                        for i, f in enumerate(frame.schema.fields)])
    return stats.select(F.col("__rows").alias("rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "rows", "non_null")


def stacked_values(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(source, v): the non-null values of several columns as doubles, one table."""
    parts = [frame.where(F.col(col).isNotNull())
             .select(F.lit(name).alias("source"), F.col(col).cast("double").alias("v"))
             for name, frame, col in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def density_histograms(values: DataFrame, max_bins: int = 50) -> DataFrame:
    """Per source: equal-width bins over [min, max] with an automatic count, area one.

    Bin width 2 IQR n^(-1/3) (Freedman-Diaconis), at most ``max_bins`` and at least one
    bin; floor(sqrt(n)) bins when the IQR is 0. Each bin is [lo, hi), the last closed.
    """
    counted = values.groupBy("source", "v").agg(F.count(F.lit(1)).alias("__c"))
    stats = interpolated_quantiles(counted, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fd_width = 2 * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    bins = F.when(iqr > 0, F.least(F.lit(max_bins), F.greatest(
        F.lit(1), F.ceil((F.col("mx") - F.col("mn")) / fd_width).cast("int")))).otherwise(
        F.greatest(F.lit(1), F.floor(F.sqrt(F.col("n").cast("double"))).cast("int")))
    stats = stats.withColumn("bins", bins).withColumn(
        "width", (F.col("mx") - F.col("mn")) / F.col("bins"))
    grid = stats.select("source", "n", "mn", "mx", "bins", "width",
                        F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    grid = grid.withColumns({"lo": F.col("mn") + F.col("bin") * F.col("width"),
                             "hi": F.col("mn") + (F.col("bin") + 1) * F.col("width")})
    # A constant column has width 0: every value falls in bin 0.
    assigned = counted.join(stats.select("source", "mn", "bins", "width"), "source").select(
        "source", "__c",
        F.when(F.col("width") > 0, F.least(F.floor((F.col("v") - F.col("mn")) / F.col("width")),
                                           F.col("bins") - 1)).otherwise(F.lit(0)).cast("int").alias("bin"))
    per_bin = assigned.groupBy("source", "bin").agg(F.sum("__c").alias("__k"))
    out = grid.join(per_bin, ["source", "bin"], "left")
    density = F.coalesce(F.col("__k"), F.lit(0)) / (F.col("n") * F.col("width"))
    return out.select("source", F.col("bin").cast("int"), F.col("lo").cast("double"),
                      F.col("hi").cast("double"),
                      F.when(F.col("width") > 0, density).alias("density"))


def kernel_density(values: DataFrame, points: int = 100, reach: float = 3.0) -> DataFrame:
    """Per source: Gaussian kernel density on ``points`` grid points from min - reach h to
    max + reach h, with Scott's bandwidth h = sd n^(-1/5). Sources with fewer than two
    values or zero spread give no rows.

    Values are pre-counted; the grid is ``points`` rows per source, so the cross product
    is bounded by points x distinct values and aggregated map-side.
    """
    counted = values.groupBy("source", "v").agg(F.count(F.lit(1)).alias("__c"))
    stats = values.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"),
                                         F.max("v").alias("mx"), F.stddev_samp("v").alias("sd"))
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumns({"lo": F.col("mn") - reach * F.col("h"),
                               "hi": F.col("mx") + reach * F.col("h")})
    grid = stats.select("source", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    pairs = counted.join(F.broadcast(grid), "source")   # a few rows per source
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    dens = pairs.groupBy("source", "point", "x", "n").agg(F.sum(F.col("__c") * kernel).alias("__s"))
    return dens.select("source", F.col("point").cast("int"), "x",
                       (F.col("__s") / F.col("n")).alias("density"))


INT_BOUNDS = (("byte", -128, 127), ("short", -32768, 32767), ("int", -2147483648, 2147483647))
FLOAT_MAX = 3.4028235e38


def narrow_type_plan(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, source_type, narrow_type): the narrowest type holding each column's
    observed range, with strict bounds (a column holding 127 gets short). Floating columns
    get float when inside float's range, else double. An all-null column keeps its type."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    stats = frame.agg(*[F.min(c).alias(f"__mn{i}") for i, c in enumerate(columns)],
                      *[F.max(c).alias(f"__mx{i}") for i, c in enumerate(columns)])
    entries = []
    for i, c in enumerate(columns):
        src = type_name(types[c])
        mn, mx = F.col(f"__mn{i}"), F.col(f"__mx{i}")
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            narrow = F.when(mn.isNull(), F.lit(src)).when(
                (mn > -FLOAT_MAX) & (mx < FLOAT_MAX), F.lit("float")).otherwise(F.lit("double"))
        else:
            narrow = F.when(mn.isNull(), F.lit(src))
            for name, lo, hi in INT_BOUNDS:
                narrow = narrow.when((mn > lo) & (mx < hi), F.lit(name))
            narrow = narrow.otherwise(F.lit("long"))
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(src).alias("source_type"),
                                narrow.alias("narrow_type")))
    return stats.select(F.inline(F.array(*entries)))
