"""Small hand-built inputs with known answers, including ties, nulls and late clicks.

All ids, devices and articles below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickforge.functions.apps import app_ids
from clickforge.functions.timefn import local_date, local_text
from clickforge.operators import metrics
from clickforge.operators.clicks import click_log
from clickforge.operators.encoding import (apply_dictionaries, count_encode, first_seen_dictionaries,
                                           frequency_dictionary, value_order_dictionary)
from clickforge.operators.gaps import exposure_gaps
from clickforge.operators.profiling import narrow_type_plan

D8, D9, D10 = dt.date(2025, 3, 8), dt.date(2025, 3, 9), dt.date(2025, 3, 10)


def test_local_time_boundary(spark):
    df = spark.createDataFrame([(1573142399999,), (1573142400000,)], "ms long")
    out = df.select(local_date("ms").alias("d"), local_text("ms").alias("t")).collect()
    assert [r.d for r in out] == [dt.date(2019, 11, 7), dt.date(2019, 11, 8)]
    assert out[0].t == "2019-11-07 23:59:59.999" and out[1].t == "2019-11-08 00:00:00.000"


@pytest.mark.parametrize("bucket_ms", [1, 150, 10_000])
def test_gaps_with_ties(spark, bucket_ms):
    times = [100, 100, 250, 400, 400, 400, 900]
    rows = spark.createDataFrame([(i, "k", t) for i, t in enumerate(times)], "id long, g string, ts long")
    out = {r.id: r for r in exposure_gaps(rows, ["g"], (1, 2), bucket_ms).collect()}
    expect = {100: (None, 0, None, 150), 250: (150, 150, 150, 150), 400: (150, 0, 300, 0),
              900: (500, None, 500, None)}
    for i, t in enumerate(times):
        r = out[i]
        got = (r.g_prev1_exposure_ts_gap, r.g_next1_exposure_ts_gap,
               r.g_prev2_exposure_ts_gap, r.g_next2_exposure_ts_gap)
        assert got == expect[t], (t, got)


def test_gaps_null_key_is_a_group(spark):
    rows = spark.createDataFrame([(1, None, 10), (2, None, 30), (3, "a", 20)], "id long, g string, ts long")
    out = {r.id: r.g_prev1_exposure_ts_gap for r in exposure_gaps(rows, ["g"], (1,)).collect()}
    assert out == {1: None, 2: 20, 3: None}


def test_click_log_dates_by_click(spark):
    # Shown at 23:59 local on March 8, clicked at 00:01 on March 9; one negative delay.
    shown = 1741449540000
    rows = spark.createDataFrame(
        [(1, 1, shown + 120000, shown), (2, 1, shown - 5, shown), (3, 1, shown, shown),
         (4, 0, shown + 10, shown), (5, 1, None, shown)],
        "id long, target int, timestamp long, ts long")
    out = {r.id: r for r in click_log(rows).collect()}
    assert set(out) == {1, 3}
    assert out[1].click_day == D9 and out[3].delay_ms == 0


def test_first_seen_codes_and_counts(spark):
    rows = spark.createDataFrame([(1, 0, "b"), (2, 0, None), (3, 0, "a"), (4, 1, "b"), (5, 1, "c")],
                                 "id long, so int, c string")
    d = first_seen_dictionaries(rows, ["c"], ["so", "id"])
    coded = {r.id: r.c for r in apply_dictionaries(rows, ["c"], d).collect()}
    assert coded == {1: 0, 2: -1, 3: 1, 4: 0, 5: 2}
    counts = {r.id: r.c_count for r in count_encode(rows, ["c"]).collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 2, 5: 1}


def test_value_and_frequency_codes(spark):
    rows = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), ("c",), ("c",), ("2.10",), ("2.2",)], "v string")
    by_value = {r.value: r.code for r in value_order_dictionary(rows, "v").collect()}
    assert by_value["2.10"] < by_value["2.2"] < by_value["a"] < by_value["b"] < by_value["c"]
    by_freq = {r.value: r.code for r in frequency_dictionary(rows, "v").collect()}
    assert by_freq == {"2.10": 0, "2.2": 1, "a": 2, "b": 3, "c": 4}


def test_dense_codes_span_partitions(spark):
    rows = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), F.lit(0).alias("so"), (F.col("id") * 7919 % 5000).cast("string").alias("c"))
    d = first_seen_dictionaries(rows, ["c"], ["so", "id"]).toPandas()
    assert sorted(d.code) == list(range(5000))
    first = d.set_index("value").code
    assert first[str(0)] == 0 and first[str(7919 % 5000)] == 1


def test_narrow_types(spark):
    df = spark.createDataFrame(
        [(-127, 0, -128, 0, 1741360512599, 0.0, None), (126, 127, 0, 32767, 1741360512600, 1.0, None)],
        "a long, b long, c long, d long, e long, f double, g double")
    plan = {r.column_name: r.narrow_type for r in narrow_type_plan(df, df.columns).collect()}
    assert plan == {"a": "byte", "b": "short", "c": "short", "d": "int", "e": "long",
                    "f": "float", "g": "double"}


def test_metrics_example(spark):
    scored = spark.createDataFrame([(0.04, 0), (0.101, 0), (0.201, 1), (0.301, 0), (0.301, 1), (0.6, 1)],
                                   "score double, label int")
    auc = metrics.roc_auc(scored).first()
    assert auc.auc == pytest.approx(5 / 6)
    best = metrics.best_threshold(metrics.threshold_curve(scored)).first()
    assert best.step == 26 and best.threshold == pytest.approx(0.102)
    assert best.f1 == pytest.approx(6 / 7) and best.positive_rate == pytest.approx(4 / 6)
    flipped = metrics.roc_auc(scored.withColumn("label", 1 - F.col("label"))).first()
    assert flipped.auc == pytest.approx(1 - auc.auc)


def test_threshold_grid_is_double_arithmetic(spark):
    curve = metrics.threshold_curve(spark.createDataFrame([(0.5, 1)], "score double, label int"))
    got = [r.threshold for r in curve.orderBy("step").collect()]
    assert got == [0.05 + s * 0.002 for s in range(201)]


def test_app_ids(spark):
    # A made-up list with a repeated app and a version token.
    df = spark.createDataFrame([("[app_1 app_20 app_1 v1.5]",), (None,), ("[]",)], "applist string")
    assert [r.ids for r in df.select(app_ids("applist").alias("ids")).collect()] == [[1, 20, 1], [], []]


def test_stacked_gaps_equal_single_key_sets(spark):
    rows = spark.createDataFrame(
        [(1, "a", 1, 100), (2, "a", 1, 100), (3, "a", 2, 250), (4, None, 2, 400), (5, "b", None, 400),
         (6, "a", 1, 900), (7, None, 2, 901)], "id long, g string, h int, ts long")
    from clickforge.operators.gaps import exposure_gaps_many
    sets = [("g",), ("h",), ("g", "h")]
    many = exposure_gaps_many(rows, sets, (1, 2), bucket_ms=200)
    single = None
    for ks in sets:
        one = exposure_gaps(rows, ks, (1, 2), bucket_ms=200)
        single = one if single is None else single.join(one, "id")
    single = single.select(*many.columns)
    assert many.exceptAll(single).count() == 0 and single.exceptAll(many).count() == 0


@pytest.mark.parametrize("bucket_ms", [150, 10_000])
def test_gaps_of_busy_keys_equal_those_of_others(spark, bucket_ms):
    from clickforge.operators.gaps import exposure_gaps_many
    rows = spark.range(400).select("id", F.when(F.col("id") % 7 > 0, F.concat(F.lit("d"), F.col("id") % 5)).alias("deviceid"),
                                   (F.col("id") % 3).alias("pos"), F.when(F.col("id") % 11 > 0, F.col("id") * 37 % 900).alias("ts"))
    one = [exposure_gaps(rows, ["deviceid"], (1, 3), bucket_ms, whole_rows=n) for n in (0, 1000)]
    sets = [("deviceid",), ("pos", "deviceid"), ("pos",)]
    many = [exposure_gaps_many(rows, sets, (1, 3), bucket_ms, whole_rows=n).localCheckpoint() for n in (70, 1000)]
    for a, b in [one, many]:
        assert a.count() == 400 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _exchanges(frame) -> int:
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_gaps_move_impressions_once(spark):
    from clickforge.operators.gaps import exposure_gaps_many
    rows = spark.range(10).select("id", (F.col("id") % 3).alias("deviceid"), (F.col("id") % 2).alias("pos"), F.col("id").alias("ts"))
    assert _exchanges(exposure_gaps(rows, ["deviceid"])) == 1
    assert _exchanges(exposure_gaps_many(rows, [("deviceid",), ("pos", "deviceid")])) == 1


def test_rows_are_moved_only_for_repeated_ids(spark):
    from clickforge.sources.tables import dedupe_by_id
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, "d")], "id long, v string")
    assert sorted(map(tuple, dedupe_by_id(rows).collect()), key=str) == [(1, "a"), (2, "b"), (3, "d"), (None, "c")]
    assert [tuple(r) for r in dedupe_by_id(rows, rows.where("id IS NULL OR id < 3")).collect()] == [(3, "d")]
    assert _exchanges(dedupe_by_id(rows.where("id = 1"))) == 0
