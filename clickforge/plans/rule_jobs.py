"""Input rules: how many rows of the five inputs break each rule, and those rows themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.session import new_work_dir
from clickforge.sources import schemas
from clickforge.sources.tables import read_table

# Every rule and the table whose rows it looks at.
RULES = {
    "repeated_row": "train_impressions", "click_time_missing": "train_impressions",
    "click_before_impression": "train_impressions", "click_time_unclicked": "train_impressions",
    "id_in_train": "test_impressions", "not_in_template": "test_impressions",
    "not_in_test": "submission_template", "profile_conflict": "user_profiles", "no_apps": "app_lists",
}


def _with_presence(rows: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """``rows`` with whether their id occurs in ``other``; null ids are equal."""
    ids = other.select(F.col("id").alias("__id")).distinct().withColumn(name, F.lit(True))
    return rows.join(ids, F.col("id").eqNullSafe(F.col("__id")), "left").drop("__id")


def _broken(rows: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """(rule, table_name, record) for each of the distinct ``rows`` and each rule it breaks."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    record = F.to_json(F.struct(*schemas.SCHEMAS[table].names))
    return rows.select(F.explode(names).alias("rule"), F.lit(table).alias("table_name"), record.alias("record"))


def input_rule_check(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(rule, table_name, checked, broken, share), a row per rule.

    The broken rows are written to ``out_dir``, a folder per rule, as JSON records. The first
    rule looks at stored rows, the others at distinct ones.
    """
    stored = {t: read_table(spark, base_dir, t) for t in dict.fromkeys(RULES.values())}
    distinct = {t: rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies")).checkpoint()
                for t, rows in stored.items()}
    train, test = distinct["train_impressions"], distinct["test_impressions"]
    template, profiles = distinct["submission_template"], distinct["user_profiles"]

    repeats = train.where("__copies > 1").withColumn("__copy", F.explode(F.sequence(F.lit(2), F.col("__copies"))))
    clicked, time = F.col("target") == 1, F.col("timestamp")
    conflicts = profiles.groupBy(F.col("deviceid").alias("__device")).count().where("count > 1")
    known = _with_presence(_with_presence(test, train, "__train"), template, "__template")
    broken = reduce(DataFrame.unionByName, [
        _broken(repeats, "train_impressions", {"repeated_row": F.lit(True)}),
        _broken(train, "train_impressions", {
            "click_time_missing": clicked & time.isNull(), "click_before_impression": clicked & (time < F.col("ts")),
            "click_time_unclicked": (F.col("target") == 0) & time.isNotNull()}),
        _broken(known, "test_impressions", {"id_in_train": F.col("__train"), "not_in_template": F.col("__template").isNull()}),
        _broken(_with_presence(template, test, "__test"), "submission_template", {"not_in_test": F.col("__test").isNull()}),
        _broken(profiles.join(conflicts, F.col("deviceid").eqNullSafe(F.col("__device")), "left_semi"),
                "user_profiles", {"profile_conflict": F.lit(True)}),
        _broken(distinct["app_lists"], "app_lists", {"no_apps": F.col("applist").isNull() | ~F.col("applist").rlike("[0-9]")}),
    ])
    target = out_dir or new_work_dir(spark, "broken_rows")
    broken.write.partitionBy("rule").parquet(target)

    written = spark.read.schema("table_name string, record string, rule string").parquet(target)
    counts = written.groupBy("rule").agg(F.count(F.lit(1)).alias("broken"))
    sizes = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("distinct_rows"), F.coalesce(F.sum("__copies"), F.lit(0)).alias("stored_rows"))
        .withColumn("table_name", F.lit(t)) for t, rows in distinct.items()])
    checked = F.when(F.col("rule") == "repeated_row", F.col("stored_rows")).otherwise(F.col("distinct_rows"))
    return (spark.createDataFrame(list(RULES.items()), "rule string, table_name string")
            .join(sizes, "table_name").join(counts, "rule", "left")
            .select("rule", "table_name", checked.alias("checked"), F.coalesce("broken", F.lit(0)).alias("broken"))
            .withColumn("share", F.try_divide("broken", "checked")))


INPUT_RULE_CHECK_SQL = """
WITH tr AS (SELECT DISTINCT * FROM train_impressions), te AS (SELECT DISTINCT * FROM test_impressions),
tp AS (SELECT DISTINCT * FROM submission_template), up AS (SELECT DISTINCT * FROM user_profiles),
al AS (SELECT DISTINCT * FROM app_lists),
r AS (
  SELECT 'repeated_row' AS rule, 'train_impressions' AS table_name, (SELECT count(*) FROM train_impressions) AS checked,
         (SELECT count(*) FROM train_impressions) - (SELECT count(*) FROM tr) AS broken
  UNION ALL SELECT 'click_time_missing', 'train_impressions', count(*),
         count(*) FILTER (WHERE target = 1 AND "timestamp" IS NULL) FROM tr
  UNION ALL SELECT 'click_before_impression', 'train_impressions', count(*),
         count(*) FILTER (WHERE target = 1 AND "timestamp" < ts) FROM tr
  UNION ALL SELECT 'click_time_unclicked', 'train_impressions', count(*),
         count(*) FILTER (WHERE target = 0 AND "timestamp" IS NOT NULL) FROM tr
  UNION ALL SELECT 'id_in_train', 'test_impressions', count(*),
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tr WHERE tr.id IS NOT DISTINCT FROM te.id)) FROM te
  UNION ALL SELECT 'not_in_template', 'test_impressions', count(*),
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.id IS NOT DISTINCT FROM te.id)) FROM te
  UNION ALL SELECT 'not_in_test', 'submission_template', count(*),
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM te WHERE te.id IS NOT DISTINCT FROM tp.id)) FROM tp
  UNION ALL SELECT 'profile_conflict', 'user_profiles', count(*), count(*) FILTER (WHERE n > 1)
         FROM (SELECT count(*) OVER (PARTITION BY deviceid) AS n FROM up)
  UNION ALL SELECT 'no_apps', 'app_lists', count(*),
         count(*) FILTER (WHERE applist IS NULL OR NOT regexp_matches(applist, '[0-9]')) FROM al)
SELECT rule, table_name, checked, broken, CAST(broken AS DOUBLE) / nullif(checked, 0) AS share FROM r
"""
