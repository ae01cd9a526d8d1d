"""Profiling jobs over the five raw inputs. Rows count as stored (repeated deliveries
included) unless a job says otherwise, since these describe the files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.apps import app_ids
from clickforge.functions.timefn import local_text
from clickforge.operators.profiling import (column_profile, density_histograms, kernel_density,
                                            narrow_type_plan, stacked_values, value_counts)
from clickforge.session import new_work_dir
from clickforge.sources import tables
from clickforge.sources.schemas import SCHEMAS

NUMERIC_TRAIN_COLUMNS = ("id", "target", "timestamp", "ts", "pos", "lng", "lat")


def _raw(spark, base_dir, name):
    return tables.read_table(spark, base_dir, name)


def category_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    train, users = _raw(spark, base_dir, "train_impressions"), _raw(spark, base_dir, "user_profiles")
    parts = [value_counts(train, c, f"train_impressions.{c}")
             for c in ("pos", "netmodel", "device_vendor", "device_version", "ts", "target")]
    parts += [value_counts(users, c, f"user_profiles.{c}")
              for c in ("gender", "personidentification", "level")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("source", F.desc("rows"), "value")


def device_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = {"train": _raw(spark, base_dir, "train_impressions"),
               "test": _raw(spark, base_dir, "test_impressions"),
               "apps": _raw(spark, base_dir, "app_lists"),
               "users": _raw(spark, base_dir, "user_profiles")}
    sources["both"] = sources["train"].select("deviceid").unionByName(sources["test"].select("deviceid"))
    parts = [frame.agg(F.count_distinct("deviceid").alias("devices"))
             .select(F.lit(name).alias("source"), "devices")
             for name, frame in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [column_profile(tables.stored_table(spark, base_dir, name), name)
             for name in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distribution_sources(spark, base_dir):
    train, test = _raw(spark, base_dir, "train_impressions"), _raw(spark, base_dir, "test_impressions")
    users = _raw(spark, base_dir, "user_profiles")
    return stacked_values([
        ("user_profiles.personalscore", users, "personalscore"),
        ("user_profiles.followscore", users, "followscore"),
        ("train_impressions.ts", train, "ts"),
        ("test_impressions.ts", test, "ts"),
        ("train_impressions.timestamp", train, "timestamp"),
    ])


def density_histograms_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return density_histograms(_distribution_sources(spark, base_dir))


def kernel_density_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return kernel_density(_distribution_sources(spark, base_dir))


def app_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = _raw(spark, base_dir, "app_lists")
    pairs = apps.select("deviceid", F.explode(app_ids("applist")).alias("app_id")).distinct()
    return pairs.groupBy("app_id").agg(F.count(F.lit(1)).alias("devices"))


def device_app_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = _raw(spark, base_dir, "app_lists")
    return (apps.select("deviceid", F.explode(app_ids("applist")).alias("app_id"))
            .groupBy("deviceid", "app_id").agg(F.count(F.lit(1)).alias("listings")))


def matching_guid_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    users = _raw(spark, base_dir, "user_profiles")
    return users.where(F.col("guid") == F.col("deviceid")).distinct()


def split_time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _raw(spark, base_dir, "train_impressions"), _raw(spark, base_dir, "test_impressions")
    parts = [frame.where(F.col(col).isNotNull()).agg(
                 F.min(col).alias("first_ms"), F.max(col).alias("last_ms"),
                 F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "*")
             for name, frame, col in (("train", train, "ts"), ("test", test, "ts"),
                                      ("click", train, "timestamp"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "first_ms", "last_ms", local_text("first_ms").alias("first_local"),
                      local_text("last_ms").alias("last_local"), "rows")


def first_rows_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    # Top-k by (ts, id): each partition keeps its n smallest rows before the merge.
    return tables.train_rows(spark, base_dir).orderBy("ts", "id").limit(n)


def _mean(frame: DataFrame, c: str):
    """Mean without rounding drift: integral sums are exact decimals, divided once."""
    from pyspark.sql.types import DoubleType, FloatType
    dtype = frame.schema[c].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.avg(c).cast("double")
    return F.try_divide(F.sum(F.col(c).cast("decimal(20,0)")).cast("double"), F.count(c).cast("double"))


def column_min_max_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    train, users = _raw(spark, base_dir, "train_impressions"), _raw(spark, base_dir, "user_profiles")
    parts = []
    for frame, table, cols in ((train, "train_impressions", ("target", "timestamp", "ts", "pos", "lng", "lat")),
                               (users, "user_profiles", ("gender", "personalscore", "followscore",
                                                         "personidentification", "level"))):
        stats = frame.agg(*[F.struct(F.lit(f"{table}.{c}").alias("source"),
                                     F.min(c).cast("double").alias("min_value"),
                                     F.max(c).cast("double").alias("max_value"),
                                     _mean(frame, c).alias("mean_value")).alias(f"s{i}")
                            for i, c in enumerate(cols)])
        parts.append(stats.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(cols))]))))
    return parts[0].unionByName(parts[1])


def narrow_schema_plan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick the narrowest type of each numeric column and write the narrowed copy.

    The plan is one aggregate row; its few entries are read on the driver to build the
    casts, and the copy is written under ``out_dir`` (a fresh folder under the checkpoint
    root when not given).
    """
    train = _raw(spark, base_dir, "train_impressions")
    entries = narrow_type_plan(train, NUMERIC_TRAIN_COLUMNS).collect()
    chosen = {r["column_name"]: r["narrow_type"] for r in entries}
    narrowed = train.select([F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c)
                             for c in train.columns])
    target = out_dir or new_work_dir(spark, "narrowed_train_impressions")
    narrowed.write.parquet(target)
    return spark.createDataFrame(
        [(r["column_name"], r["source_type"], r["narrow_type"]) for r in entries],
        "column_name string, source_type string, narrow_type string")


CATEGORY_VALUE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'train_impressions.{c}' AS source, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
     f"FROM train_impressions WHERE {c} IS NOT NULL GROUP BY {c}"
     for c in ("pos", "netmodel", "device_vendor", "device_version", "ts", "target")]
    + [f"SELECT 'user_profiles.{c}', CAST({c} AS VARCHAR), count(*) FROM user_profiles "
       f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("gender", "personidentification", "level")])

DEVICE_DISTINCT_COUNTS_SQL = """
SELECT 'train' AS source, count(DISTINCT deviceid) AS devices FROM train_impressions
UNION ALL SELECT 'test', count(DISTINCT deviceid) FROM test_impressions
UNION ALL SELECT 'apps', count(DISTINCT deviceid) FROM app_lists
UNION ALL SELECT 'users', count(DISTINCT deviceid) FROM user_profiles
UNION ALL SELECT 'both', count(DISTINCT deviceid) FROM
  (SELECT deviceid FROM train_impressions UNION ALL SELECT deviceid FROM test_impressions)"""

_DUCK_TYPES = "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END"


def _profile_sql(table: str, columns: list[str]) -> str:
    counts = ", ".join(f"count({c}) AS c{i}" for i, c in enumerate(columns))
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"(SELECT {_DUCK_TYPES} FROM (SELECT data_type FROM information_schema.columns "
        f"WHERE table_name = '{table}' AND column_name = '{c}')) AS data_type, "
        f"(SELECT count(*) FROM {table}) AS rows, (SELECT count({c}) FROM {table}) AS non_null"
        for c in columns)


TABLE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(name, [f.name for f in schema.fields]) for name, schema in SCHEMAS.items())

_DIST_SOURCES = """
WITH vals AS (
  SELECT 'user_profiles.personalscore' AS source, CAST(personalscore AS DOUBLE) AS v FROM user_profiles WHERE personalscore IS NOT NULL
  UNION ALL SELECT 'user_profiles.followscore', CAST(followscore AS DOUBLE) FROM user_profiles WHERE followscore IS NOT NULL
  UNION ALL SELECT 'train_impressions.ts', CAST(ts AS DOUBLE) FROM train_impressions WHERE ts IS NOT NULL
  UNION ALL SELECT 'test_impressions.ts', CAST(ts AS DOUBLE) FROM test_impressions WHERE ts IS NOT NULL
  UNION ALL SELECT 'train_impressions.timestamp', CAST("timestamp" AS DOUBLE) FROM train_impressions WHERE "timestamp" IS NOT NULL)"""

DENSITY_HISTOGRAMS_SQL = _DIST_SOURCES + """,
s0 AS (SELECT source, count(*) AS n, min(v) AS mn, max(v) AS mx,
              quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals GROUP BY source),
s AS (SELECT *, CASE WHEN iqr > 0 THEN least(50, greatest(1, CAST(ceil((mx - mn) / (2 * iqr * pow(CAST(n AS DOUBLE), -1.0 / 3.0))) AS INTEGER)))
                     ELSE greatest(1, CAST(floor(sqrt(CAST(n AS DOUBLE))) AS INTEGER)) END AS bins FROM s0),
s2 AS (SELECT *, (mx - mn) / bins AS width FROM s),
g AS (SELECT s2.*, CAST(b.bin AS INTEGER) AS bin FROM s2, LATERAL (SELECT unnest(range(s2.bins)) AS bin) b),
a AS (SELECT vals.source, CASE WHEN width > 0 THEN least(floor((v - mn) / width), bins - 1) ELSE 0 END AS bin, count(*) AS k
      FROM vals JOIN s2 USING (source) GROUP BY ALL)
SELECT g.source, g.bin, mn + g.bin * width AS lo, mn + (g.bin + 1) * width AS hi,
       CASE WHEN width > 0 THEN coalesce(a.k, 0) / (n * width) END AS density
FROM g LEFT JOIN a ON g.source = a.source AND g.bin = a.bin"""

KERNEL_DENSITY_CURVES_SQL = _DIST_SOURCES + """,
s AS (SELECT source, count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) AS sd FROM vals GROUP BY source
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
s2 AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS h FROM s),
s3 AS (SELECT *, mn - 3.0 * h AS lo, mx + 3.0 * h AS hi FROM s2),
g AS (SELECT s3.source, s3.n, s3.h, CAST(p.point AS INTEGER) AS point, lo + p.point * (hi - lo) / 99 AS x
      FROM s3, LATERAL (SELECT unnest(range(100)) AS point) p)
SELECT g.source, g.point, g.x, sum(exp(-0.5 * ((g.x - vals.v) / g.h) * ((g.x - vals.v) / g.h)) / (g.h * sqrt(2 * pi()))) / max(g.n) AS density
FROM g JOIN vals ON g.source = vals.source GROUP BY g.source, g.point, g.x"""

_APP_IDS_SQL = ("SELECT deviceid, CAST(unnest(list_filter(regexp_extract_all(coalesce(applist, ''), "
                "'[0-9]+(\\.[0-9]+)?'), lambda s: NOT contains(s, '.'))) AS BIGINT) AS app_id FROM app_lists")

APP_VOCABULARY_SQL = f"SELECT app_id, count(DISTINCT deviceid) AS devices FROM ({_APP_IDS_SQL}) GROUP BY app_id"

DEVICE_APP_IDS_SQL = f"SELECT deviceid, app_id, count(*) AS listings FROM ({_APP_IDS_SQL}) GROUP BY ALL"

MATCHING_GUID_PROFILES_SQL = "SELECT DISTINCT * FROM user_profiles WHERE guid = deviceid"

_TEXT = ("strftime(make_timestamp(CAST(({c} + 28800000) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S.') "
         "|| lpad(CAST(({c} + 28800000) % 1000 AS VARCHAR), 3, '0')")

SPLIT_TIME_SPAN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, min({col}) AS first_ms, max({col}) AS last_ms, "
    f"{_TEXT.format(c=f'min({col})')} AS first_local, {_TEXT.format(c=f'max({col})')} AS last_local, "
    f"count({col}) AS rows FROM {table}"
    for name, table, col in (("train", "train_impressions", "ts"), ("test", "test_impressions", "ts"),
                             ("click", "train_impressions", '"timestamp"')))

FIRST_ROWS_PREVIEW_SQL = "SELECT DISTINCT * FROM train_impressions ORDER BY ts, id LIMIT 5"

COLUMN_MIN_MAX_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS source, CAST(min({q}) AS DOUBLE) AS min_value, CAST(max({q}) AS DOUBLE) AS max_value, "
    f"CAST(sum({q}) AS DOUBLE) / count({q}) AS mean_value FROM {t}"
    for t, cols in (("train_impressions", ("target", "timestamp", "ts", "pos", "lng", "lat")),
                    ("user_profiles", ("gender", "personalscore", "followscore", "personidentification", "level")))
    for c in cols for q in [f'"{c}"'])


def _narrow_sql() -> str:
    parts = []
    for c, kind in (("id", "long"), ("target", "int"), ("timestamp", "long"), ("ts", "long"),
                    ("pos", "int"), ("lng", "double"), ("lat", "double")):
        q = f'"{c}"'
        if kind == "double":
            rule = (f"CASE WHEN min({q}) IS NULL THEN 'double' WHEN min({q}) > -3.4028235e38 AND "
                    f"max({q}) < 3.4028235e38 THEN 'float' ELSE 'double' END")
        else:
            rule = (f"CASE WHEN min({q}) IS NULL THEN '{kind}' "
                    f"WHEN min({q}) > -128 AND max({q}) < 127 THEN 'byte' "
                    f"WHEN min({q}) > -32768 AND max({q}) < 32767 THEN 'short' "
                    f"WHEN min({q}) > -2147483648 AND max({q}) < 2147483647 THEN 'int' ELSE 'long' END")
        parts.append(f"SELECT '{c}' AS column_name, '{kind}' AS source_type, {rule} AS narrow_type "
                     "FROM train_impressions")
    return " UNION ALL ".join(parts)


NARROW_SCHEMA_PLAN_SQL = _narrow_sql()


def input_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One long table profiling all inputs: (section, source, item, value) as text.

    Sections: columns (type, non-null and stored rows), devices (distinct devices per
    source), time_span (first and last local times), value_counts, distributions
    (density histograms of scores and times), app_vocabulary (its size) and preview (the
    earliest labelled impressions as JSON).
    """
    cols = table_column_profile(spark, base_dir).select(
        F.lit("columns").alias("section"), F.col("table_name").alias("source"),
        F.col("column_name").alias("item"),
        F.format_string("%s, %d of %d non-null", "data_type", "non_null", "rows").alias("value"))
    devices = device_distinct_counts(spark, base_dir).select(
        F.lit("devices"), "source", F.lit("distinct devices"), F.col("devices").cast("string"))
    spans = split_time_span(spark, base_dir).select(
        F.lit("time_span"), "source", F.lit("first .. last"),
        F.concat_ws(" .. ", "first_local", "last_local"))
    counts = category_value_counts(spark, base_dir).select(
        F.lit("value_counts"), "source", "value", F.col("rows").cast("string"))
    dists = density_histograms_report(spark, base_dir).select(
        F.lit("distributions"), "source", F.format_string("bin %d [%.6g, %.6g)", "bin", "lo", "hi"),
        F.col("density").cast("string"))
    vocab = app_vocabulary(spark, base_dir).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("app_vocabulary"), F.lit("app_lists"), F.lit("distinct app ids"), F.col("n").cast("string"))
    preview = first_rows_preview(spark, base_dir).select(
        F.lit("preview"), F.lit("train_impressions"), F.col("id").cast("string"),
        F.to_json(F.struct("*")))
    parts = [cols, devices, spans, counts, dists, vocab, preview]
    names = ["section", "source", "item", "value"]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p.toDF(*names))
    return out
