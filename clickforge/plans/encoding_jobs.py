"""Category encoding jobs: first-seen codes, codes by value and by frequency, their
histograms, and count encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge import config
from clickforge.functions.keys import LOCATION, hashed_key
from clickforge.operators.encoding import (apply_dictionaries, apply_dictionary, copied_if_small, count_encode,
                                           equal_width_histogram, first_seen_dictionaries,
                                           frequency_dictionary, table_sizes, value_order_dictionary)
from clickforge.plans.common import narrow_impressions, stacked_impressions_sql
from clickforge.sources import tables

CODE_COLUMNS = config.CATEGORY_COLUMNS


def with_split_order(rows: DataFrame) -> DataFrame:
    """Train rows come before test rows, then ascending id."""
    return rows.withColumn("__split_order", F.when(F.col("split") == "train", 0).otherwise(1))


def category_codes_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = with_split_order(narrow_impressions(spark, base_dir, "id", "split", *CODE_COLUMNS)) \
        .select("id", "__split_order", *CODE_COLUMNS)
    dictionaries = first_seen_dictionaries(rows, CODE_COLUMNS, ["__split_order", "id"])
    # Three columns tell the place. They are coded once per place, and joined to the rows together.
    about_place = ["lng", "lat", LOCATION]
    texts = rows.withColumns({"__lng": F.col("lng").cast("string"), "__lat": F.col("lat").cast("string")})
    keyed = texts.withColumn("__place", hashed_key(["__lng", "__lat"])).drop("__lng", "__lat")
    places = apply_dictionaries(keyed.select("__place", *about_place).dropDuplicates(["__place"]), about_place, dictionaries)
    coded = apply_dictionaries(keyed.drop(*about_place), [c for c in CODE_COLUMNS if c not in about_place], dictionaries)
    size = table_sizes(rows, [LOCATION])[LOCATION]
    return coded.join(copied_if_small(places, size), "__place").select("id", *CODE_COLUMNS)


def app_version_codes_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    train = tables.train_rows(spark, base_dir, dedupe=False)
    return value_order_dictionary(train, "app_version")


def osversion_codes_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    train = tables.train_rows(spark, base_dir)
    return frequency_dictionary(train, "osversion").select(
        "value", F.col("rows").cast("long"), "code")


def category_code_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    train = tables.train_rows(spark, base_dir)
    parts = []
    for name, dictionary in (("app_version", value_order_dictionary(train, "app_version")),
                             ("osversion", frequency_dictionary(train, "osversion"))):
        coded = apply_dictionary(train.select(name).where(F.col(name).isNotNull()), name,
                                 dictionary, out_col="code")
        hist = equal_width_histogram(coded, "code")
        parts.append(hist.select(F.lit(name).alias("column_name"), "*"))
    return parts[0].unionByName(parts[1])


def value_count_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = narrow_impressions(spark, base_dir, "id", *CODE_COLUMNS)
    return count_encode(rows, CODE_COLUMNS).select("id", *[f"{c}_count" for c in CODE_COLUMNS])


def _first_seen_sql() -> str:
    dicts, joins, cols = [], [], []
    for i, c in enumerate(CODE_COLUMNS):
        dicts.append(f"""d{i} AS (
  SELECT v, row_number() OVER (ORDER BY ft IS NULL, ft, fs) - 1 AS code FROM (
    SELECT {c} AS v, min(CASE WHEN split = 'train' THEN id END) AS ft,
           min(CASE WHEN split = 'test' THEN id END) AS fs
    FROM imp WHERE {c} IS NOT NULL GROUP BY {c}))""")
        joins.append(f"LEFT JOIN d{i} ON imp.{c} = d{i}.v")
        cols.append(f"CAST(coalesce(d{i}.code, -1) AS INTEGER) AS {c}")
    return (f"WITH {stacked_impressions_sql()},\n" + ",\n".join(dicts)
            + f"\nSELECT imp.id, {', '.join(cols)}\nFROM imp " + "\n".join(joins))


CATEGORY_CODES_FIRST_SEEN_SQL = _first_seen_sql()

APP_VERSION_CODES_BY_VALUE_SQL = """
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT app_version AS value FROM train_impressions WHERE app_version IS NOT NULL)"""

OSVERSION_CODES_BY_FREQUENCY_SQL = """
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows, value) - 1 AS INTEGER) AS code
FROM (SELECT osversion AS value, count(*) AS rows FROM (SELECT DISTINCT * FROM train_impressions)
      WHERE osversion IS NOT NULL GROUP BY osversion)"""

CATEGORY_CODE_HISTOGRAMS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM train_impressions),
av AS ({APP_VERSION_CODES_BY_VALUE_SQL}),
ov AS ({OSVERSION_CODES_BY_FREQUENCY_SQL}),
coded AS (
  SELECT 'app_version' AS column_name, av.code FROM t JOIN av ON t.app_version = av.value
  UNION ALL
  SELECT 'osversion', ov.code FROM t JOIN ov ON t.osversion = ov.value),
s AS (SELECT column_name, min(code) AS mn, max(code) AS mx, count(DISTINCT code) AS n,
             CAST(max(code) - min(code) AS DOUBLE) / count(DISTINCT code) AS width
      FROM coded GROUP BY column_name),
b AS (SELECT s.*, CAST(g.bin AS INTEGER) AS bin FROM s, LATERAL (SELECT unnest(range(s.n)) AS bin) g),
a AS (SELECT coded.column_name,
             CASE WHEN s.n = 1 THEN 0 ELSE least(floor((coded.code - s.mn) / s.width), s.n - 1) END AS bin
      FROM coded JOIN s USING (column_name))
SELECT b.column_name, b.bin,
       CAST(CASE WHEN b.n = 1 THEN b.mn - 0.5 ELSE b.mn + b.bin * b.width END AS DOUBLE) AS lo,
       CAST(CASE WHEN b.n = 1 THEN b.mn + 0.5 ELSE b.mn + (b.bin + 1) * b.width END AS DOUBLE) AS hi,
       CAST((SELECT count(*) FROM a WHERE a.column_name = b.column_name AND a.bin = b.bin) AS BIGINT) AS rows
FROM b"""

VALUE_COUNT_ENCODING_SQL = (
    f"WITH {stacked_impressions_sql()}\nSELECT id, "
    + ", ".join(f"count(*) OVER (PARTITION BY {c}) AS {c}_count" for c in CODE_COLUMNS)
    + " FROM imp")
