"""Classifier metrics over a scored DataFrame (a score column and a 0/1 label column).

No metric sorts all scores in one task. The exact ROC AUC counts, for every positive, the
negatives scored below it: scores are pre-counted per distinct value, split into fixed
score bins, and the negatives below are a running count over bins (one row per bin)
plus a running count inside each bin. The threshold grid is handled the same way: each
score is mapped to the last grid step it reaches, and the per-step counts are summed from
the top, so the work does not multiply by the number of thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge import config


def _score_counts(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("__pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("__neg"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            by: Sequence[str] = (), bins: int = 1 << 16, few_ties: bool = False) -> DataFrame:
    """(by..., rows, positives, auc): exact AUC with tied scores counting one half.

    Null when either class is empty. With ``few_ties``, meant for few groups, scores are moved once,
    to their bin, and counted there; otherwise equal ones are counted before they are moved.
    """
    by = list(by)
    counts = scored.select(*by, F.col(score).alias("__s"), F.col(label).alias("__y")) if few_ties else _score_counts(scored, score, label, by)
    span = counts.groupBy(*by).agg(F.min("__s").alias("__mn"), F.max("__s").alias("__mx"))
    scale = F.when(F.col("__mx") > F.col("__mn"), F.lit(bins) / (F.col("__mx") - F.col("__mn"))) \
             .otherwise(F.lit(0.0))
    binned = counts.join(F.broadcast(span) if few_ties else span, by, "inner") if by else counts.crossJoin(F.broadcast(span))
    binned = binned.withColumn("__bin", F.least(F.floor((F.col("__s") - F.col("__mn")) * scale),
                                                F.lit(bins - 1)).cast("int"))
    if few_ties:
        binned = _score_counts(binned.select(*by, "__bin", "__s", "__y").repartition(*by, "__bin"), "__s", "__y", [*by, "__bin"])
    # Negatives in lower bins: a running sum over at most ``bins`` rows per group.
    per_bin = binned.groupBy(*by, "__bin").agg(F.sum("__neg").alias("__bneg"))
    per_bin = per_bin.withColumn("__below_bins", F.coalesce(F.sum("__bneg").over(
        Window.partitionBy(*by).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Negatives below inside the bin: a running sum over the bin's distinct scores.
    inner = Window.partitionBy(*by, "__bin").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    within = binned.withColumn("__below_in", F.coalesce(F.sum("__neg").over(inner), F.lit(0)))
    joined = within.join(per_bin.select(*by, "__bin", "__below_bins"), [*by, "__bin"])
    wins = F.col("__pos") * (F.col("__below_bins") + F.col("__below_in") + 0.5 * F.col("__neg"))
    out = joined.groupBy(*by).agg(F.sum(F.col("__pos") + F.col("__neg")).cast("long").alias("rows"),
                                  F.sum("__pos").cast("long").alias("positives"),
                                  F.sum("__neg").cast("long").alias("__negatives"),
                                  F.sum(wins).alias("__wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("__negatives") > 0),
                 F.col("__wins") / (F.col("positives").cast("double") * F.col("__negatives")))
    return out.select(*by, "rows", "positives", auc.alias("auc"))


def binned_auc(scored: DataFrame, score: str = "score", label: str = "label",
               bins: int = 10_000) -> DataFrame:
    """(auc_estimate): AUC from scores rounded into ``bins`` equal bins over [min, max],
    ties within a bin counting one half. The table that is ordered has ``bins`` rows."""
    span = scored.agg(F.min(score).alias("__mn"), F.max(score).alias("__mx"))
    scale = F.when(F.col("__mx") > F.col("__mn"), F.lit(bins) / (F.col("__mx") - F.col("__mn"))) \
             .otherwise(F.lit(0.0))
    binned = scored.crossJoin(F.broadcast(span)).withColumn(
        "__bin", F.least(F.floor((F.col(score) - F.col("__mn")) * scale), F.lit(bins - 1)).cast("int"))
    per_bin = binned.groupBy("__bin").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("__pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("__neg"))
    below = per_bin.withColumn("__below", F.coalesce(F.sum("__neg").over(
        Window.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = below.agg(F.sum(F.col("__pos") * (F.col("__below") + 0.5 * F.col("__neg"))).alias("w"),
                    F.sum("__pos").alias("p"), F.sum("__neg").alias("n"))
    return out.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                             F.col("w") / (F.col("p").cast("double") * F.col("n"))).alias("auc_estimate"))


def f1_from_counts(tp: Column, predicted: Column, actual: Column) -> Column:
    """2 TP / (predicted + actual); 0 when that sum is 0."""
    den = (predicted + actual).cast("double")
    return F.when(den > 0, (2 * tp).cast("double") / den).otherwise(F.lit(0.0))


def f1_at_threshold(scored: DataFrame, threshold: float, score: str = "score",
                    label: str = "label") -> DataFrame:
    """(threshold, tp, predicted, actual, f1) with predicted positive when score >= t."""
    hit = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    out = scored.agg(F.count_if(hit & pos).alias("tp"), F.count_if(hit).alias("predicted"),
                     F.count_if(pos).alias("actual"))
    return out.select(F.lit(threshold).cast("double").alias("threshold"), "tp", "predicted",
                      "actual", f1_from_counts(F.col("tp"), F.col("predicted"), F.col("actual")).alias("f1"))


def grid_threshold(step: Column, start: float = config.THRESHOLD_START,
                   width: float = config.THRESHOLD_STEP) -> Column:
    """Threshold of a grid step, in double arithmetic: start + step * width."""
    return F.lit(start) + step.cast("double") * F.lit(width)


def last_step_reached(score: Column, steps: int = config.THRESHOLD_STEPS,
                      start: float = config.THRESHOLD_START,
                      width: float = config.THRESHOLD_STEP) -> Column:
    """The largest grid step whose threshold is <= score (-1 below the grid)."""
    guess = F.floor((score - F.lit(start)) / F.lit(width))
    guess = F.when(grid_threshold(guess + 1, start, width) <= score, guess + 1).otherwise(guess)
    guess = F.when(grid_threshold(guess, start, width) > score, guess - 1).otherwise(guess)
    return F.least(F.greatest(guess, F.lit(-1)), F.lit(steps - 1)).cast("int")


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label",
                    steps: int = config.THRESHOLD_STEPS, start: float = config.THRESHOLD_START,
                    width: float = config.THRESHOLD_STEP) -> DataFrame:
    """(step, threshold, f1, positive_rate, tp, predicted) for every grid step."""
    spark = scored.sparkSession
    per_step = scored.groupBy(last_step_reached(F.col(score), steps, start, width).alias("step")).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == 1).alias("__p"))
    grid = spark.range(steps).select(F.col("id").cast("int").alias("step"))
    totals = per_step.agg(F.sum("__n").alias("__rows"), F.sum("__p").alias("__actual"))
    # At most steps + 1 rows: the suffix sums run on a bounded table.
    suffix = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    curve = (grid.join(per_step, "step", "left").na.fill(0, ["__n", "__p"])
             .withColumns({"predicted": F.sum("__n").over(suffix), "tp": F.sum("__p").over(suffix)})
             .crossJoin(F.broadcast(totals)))
    return curve.select(
        "step", grid_threshold(F.col("step"), start, width).alias("threshold"),
        f1_from_counts(F.col("tp"), F.col("predicted"), F.col("__actual")).alias("f1"),
        F.try_divide(F.col("predicted").cast("double"), F.col("__rows").cast("double")).alias("positive_rate"),
        F.col("tp").cast("long").alias("tp"), F.col("predicted").cast("long").alias("predicted"))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The step with the highest F1, the lowest step on ties (step 0 when all are 0)."""
    return curve.orderBy(F.desc("f1"), F.asc("step")).limit(1)


def validation_report(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(auc, threshold, f1, positive_rate) of a scored validation set."""
    best = best_threshold(threshold_curve(scored, score, label)).select(
        "threshold", "f1", "positive_rate")
    auc = roc_auc(scored, score, label).select("auc")
    return auc.crossJoin(best).select("auc", "threshold", "f1", "positive_rate")


def apply_threshold(scored: DataFrame, threshold: float | Column, score: str = "score",
                    out: str = "decision") -> DataFrame:
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return scored.withColumn(out, F.when(F.col(score) >= t, 1).otherwise(0))
