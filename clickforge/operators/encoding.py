"""Category encoders: dense codes by first appearance, by value or by frequency, and
count encoding.

Numbering a dictionary with ``row_number()`` over an unpartitioned window would move the
whole dictionary into one task. ``dense_codes`` instead range-partitions the values by the
ordering, numbers rows inside each partition and adds per-partition offsets computed from
one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import group_key

BROADCAST_BYTES = 32 << 20   # largest dictionary that every executor gets a copy of
ENTRY_BYTES = 64             # what an entry takes beside its text


def dense_codes(values: DataFrame, order_cols: Sequence[str | Column], code_col: str = "code",
                num_partitions: int | None = None, group_col: str | None = None) -> DataFrame:
    """Number the rows of ``values`` 0..n-1 in the order of ``order_cols`` (a total order),
    separately within each value of ``group_col`` when it is given.

    The ranged and indexed table is checkpointed, so the numbering is computed once and a
    lost executor cannot renumber part of it.
    """
    spark = values.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lead = [group_col] if group_col else []
    ranged = values.repartitionByRange(parts, *lead, *order_cols) \
                   .sortWithinPartitions(*lead, *order_cols)
    indexed = ranged.withColumns({"__pid": F.spark_partition_id(),
                                  "__mid": F.monotonically_increasing_id()}).checkpoint(eager=True)
    # One row per (group, partition). Groups are contiguous in the range order, so this is
    # bounded by partitions + groups; the window and the broadcast below stay small.
    keys = [*lead, "__pid"]
    per_part = indexed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__cnt"),
                                          F.min("__mid").alias("__base"))
    order = Window.partitionBy(*lead).orderBy("__pid") if lead else Window.orderBy("__pid")
    offsets = per_part.withColumn(
        "__offset",
        F.coalesce(F.sum("__cnt").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    coded = indexed.join(F.broadcast(offsets.select(*keys, "__base", "__offset")), keys)
    coded = coded.withColumn(code_col,
                             (F.col("__offset") + F.col("__mid") - F.col("__base")).cast("int"))
    return coded.drop("__pid", "__mid", "__base", "__offset")


def value_text(column: str, data_type) -> Column:
    """An exact text form of a value, used to keep several dictionaries in one table."""
    from pyspark.sql.types import StructType
    if isinstance(data_type, StructType):
        return F.when(F.col(column).isNotNull(), F.to_json(F.col(column)))
    return F.col(column).cast("string")


def table_sizes(rows: DataFrame, columns: Sequence[str], row_bytes: int = ENTRY_BYTES) -> dict[str, float]:
    """About how many bytes a table with one row per value takes, for each column.

    ``row_bytes`` is what a row holds beside the value. Used to choose between joins, never for results.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    texts = {c: value_text(c, types[c]) for c in columns}
    found = rows.agg(*[F.approx_count_distinct(t) * (F.coalesce(F.max(F.octet_length(t)), F.lit(0)) + row_bytes) for t in texts.values()]).first()
    return dict(zip(columns, found))


def join_order(sizes: dict[str, float]) -> list[str]:
    """Columns whose tables every executor gets a copy of come last: their joins move no rows, however wide."""
    return sorted(sizes, key=lambda c: (sizes[c] <= BROADCAST_BYTES, sizes[c]))


def copied_if_small(table: DataFrame, size: float) -> DataFrame:
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def first_seen_dictionaries(rows: DataFrame, columns: Sequence[str],
                            order: Sequence[str]) -> DataFrame:
    """(column_name, value, code) for several columns, numbered in one pass.

    ``value`` is the exact text form of ``value_text``; each column's non-null values are
    coded 0.. in order of first appearance under ``order``.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 value_text(c, types[c]).alias("value")) for c in columns])
    exploded = rows.select(*[F.col(c) for c in order], F.explode(entries).alias("__e"))
    firsts = (exploded.where(F.col("__e.value").isNotNull())
              .groupBy(F.col("__e.column_name").alias("column_name"),
                       F.col("__e.value").alias("value"))
              .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("__first")))
    return dense_codes(firsts, ["__first"], group_col="column_name") \
        .select("column_name", "value", "code")


def apply_dictionaries(rows: DataFrame, columns: Sequence[str], dictionaries: DataFrame,
                       missing: int = -1) -> DataFrame:
    """Replace each column by its code from ``first_seen_dictionaries`` output.

    Each column has a join of its own, the smallest dictionary first, so later joins move codes
    instead of texts. A dictionary is broadcast if its measured size allows. Only columns with
    very many values are shuffled, where adaptive execution splits hot ones. Null and unseen
    values get ``missing``.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    dictionaries = dictionaries.checkpoint()
    per_column = dictionaries.groupBy("column_name").agg(F.sum(F.octet_length("value") + ENTRY_BYTES).alias("size"))
    sizes = {r["column_name"]: r["size"] for r in per_column.collect()}   # one row per column
    out = rows
    for c in sorted(columns, key=lambda c: sizes.get(c, 0)):
        codes = dictionaries.where(F.col("column_name") == c).select(F.col("value").alias("__value"), F.col("code").alias("__code"))
        if sizes.get(c, 0) <= BROADCAST_BYTES:
            codes = F.broadcast(codes)
        out = (out.join(codes, value_text(c, types[c]) == F.col("__value"), "left")
               .withColumn(c, F.coalesce("__code", F.lit(missing)).cast("int")).drop("__value", "__code"))
    return out


def value_order_dictionary(rows: DataFrame, column: str) -> DataFrame:
    """(value, code): distinct non-null values coded in ascending value order."""
    values = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    return dense_codes(values, ["value"]).select("value", "code")


def frequency_dictionary(rows: DataFrame, column: str) -> DataFrame:
    """(value, rows, code): coded by ascending frequency, ties by ascending value."""
    counts = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return dense_codes(counts, ["rows", "value"]).select("value", "rows", "code")


def apply_dictionary(rows: DataFrame, column: str, dictionary: DataFrame,
                     out_col: str | None = None, missing: int = -1) -> DataFrame:
    """Replace a column by its code; null and unseen values get ``missing``."""
    out_col = out_col or column
    d = dictionary.select(F.col("value").alias("__value"), F.col("code").alias("__code"))
    joined = rows.join(d, rows[column] == d["__value"], "left")
    return joined.withColumn(out_col, F.coalesce("__code", F.lit(missing)).cast("int")) \
                 .drop("__value", "__code")


def count_encode(rows: DataFrame, columns: Sequence[str], suffix: str = "_count") -> DataFrame:
    """Add ``{c}_count``: impressions sharing the value (null is one value).

    Each count table is map-side combined before it is shuffled. Small ones are joined where the
    impressions are, which are shuffled only for columns with very many values.
    """
    out, sizes = rows, table_sizes(rows, columns)
    for c in sorted(columns, key=sizes.get):
        counts = (rows.groupBy(group_key([c]).alias("__gk"))
                  .agg(F.count(F.lit(1)).alias(f"{c}{suffix}")))
        out = out.withColumn("__gk", group_key([c])).join(copied_if_small(counts, sizes[c]), "__gk", "left").drop("__gk")
    return out.select(*rows.columns, *[f"{c}{suffix}" for c in columns])


def equal_width_histogram(coded: DataFrame, code_col: str = "code") -> DataFrame:
    """One bin per distinct code over [min, max]; the last bin includes the maximum.

    Returns (bin, lo, hi, rows) with empty bins included.
    """
    stats = coded.agg(F.min(code_col).alias("mn"), F.max(code_col).alias("mx"),
                      F.count_distinct(code_col).alias("n"))
    stats = stats.where(F.col("n") > 0).withColumn(
        "width", (F.col("mx") - F.col("mn")).cast("double") / F.col("n"))
    bins = stats.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("bin"))
    single = F.col("n") == 1
    bins = bins.withColumns({
        "lo": F.when(single, F.col("mn") - 0.5).otherwise(F.col("mn") + F.col("bin") * F.col("width")),
        "hi": F.when(single, F.col("mn") + 0.5).otherwise(F.col("mn") + (F.col("bin") + 1) * F.col("width")),
    })
    # The stats row is one row: broadcasting it is bounded by construction.
    assigned = coded.where(F.col(code_col).isNotNull()).crossJoin(F.broadcast(stats)).select(
        F.when(F.col("n") == 1, F.lit(0)).otherwise(
            F.least(F.floor((F.col(code_col) - F.col("mn")) / F.col("width")), F.col("n") - 1)
        ).cast("int").alias("bin"))
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    return (bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), F.col("lo").cast("double"),
                    F.col("hi").cast("double"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
