"""Click model jobs: validation with early stopping, per-round AUC, the final prediction
run and the feature ranking.

One model run serves all jobs: features are built once over train and test, a model
is fitted on the days before the validation day with the patience rule applied to its
per-round validation AUC, the decision threshold is tuned on the best round's validation
scores, and a second model is fitted on all labelled days for the best number of rounds.
Only the per-round AUC curve (at most the round cap) and a few scalars reach the driver.
"""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge import config
from clickforge.ml_run_cache import run_cache
from clickforge.operators import boosting
from clickforge.operators.metrics import best_threshold, roc_auc, threshold_curve
from clickforge.plans.common import clicks, impressions_with_days, materialise, train_with_days
from clickforge.plans.feature_jobs import FULL, FeatureConfig, feature_columns, feature_tables, joined_by_id
from clickforge.session import checkpoint_root, new_work_dir
from clickforge.sources import tables
from clickforge.sources.sinks import write_prediction_files

ABLATION_ROUNDS = 40
FITS_AT_A_TIME = 3


@dataclass
class ModelRun:
    best_round: int
    auc: float
    threshold: float
    f1: float
    positive_rate: float
    rounds_trained: int
    curve: DataFrame          # (round, auc, best) up to best + patience
    test_scores: DataFrame    # (id, probability)
    importance: DataFrame     # (feature, validation_splits, refit_splits, importance)
    training_loss: DataFrame  # (round, log_loss) of the second model on all labelled rows
    valid_scores: DataFrame   # (id, label, score) of the best round on the validation day


def stored_tables(spark: SparkSession, base_dir: str, cfg: FeatureConfig) -> list[DataFrame]:
    """The tables that make up the feature matrix; built once per session."""
    key = (checkpoint_root(spark), tables.stored_files(spark, base_dir, "train_impressions", "test_impressions"), "tables", cfg)
    return run_cache(key, lambda: feature_tables(impressions_with_days(spark, base_dir), clicks(spark, base_dir), cfg))


def labelled_matrix(spark: SparkSession, base_dir: str, cfg: FeatureConfig) -> DataFrame:
    """The feature matrix with a label."""
    return joined_by_id(stored_tables(spark, base_dir, cfg)).withColumn("label", F.col("target").cast("double"))


def model_inputs(spark: SparkSession, base_dir: str, cfg: FeatureConfig, params: boosting.BoostParams, valid_day) -> DataFrame:
    """The feature matrix with a label, category values replaced by click rates; built once per session.

    Rates are joined together with the matrix's own tables, so its wide rows are moved and stored once.
    """
    def build() -> DataFrame:
        codes = list(cfg.code_columns)
        values, labels, *others = stored_tables(spark, base_dir, cfg)
        coded = materialise(values.select("id", *codes).join(
            labels.select("id", "day", F.col("target").cast("double").alias("label")).hint("merge"), "id"))
        rates = boosting.category_rates(coded, codes, valid_day, params.rate_strength)
        labels = labels.withColumn("label", F.col("target").cast("double"))
        return materialise(joined_by_id([values.drop(*codes), labels, *others]).join(rates.hint("merge"), "id"))
    key = (checkpoint_root(spark), tables.stored_files(spark, base_dir, "train_impressions", "test_impressions"),
           "inputs", cfg, params.rate_strength, valid_day)
    return run_cache(key, build)


def train_click_model(spark: SparkSession, base_dir: str, cfg: FeatureConfig,
                 params: boosting.BoostParams, valid_day) -> ModelRun:
    work = new_work_dir(spark, "click_model")
    names, codes = feature_columns(cfg), list(cfg.code_columns)
    data = model_inputs(spark, base_dir, cfg, params, valid_day)
    in_train = F.col("split") == "train"
    fit_rows = boosting.assemble(data.where(in_train & (F.col("day") < F.lit(valid_day))), names)
    valid = boosting.assemble(data.where(in_train & (F.col("day") == F.lit(valid_day))), names)

    rounds = min(params.first_rounds, params.max_rounds)
    model = boosting.fit(fit_rows, rounds, params)
    # Margins and AUCs of earlier rounds stay as they are when trees are added.
    stretches, seen = [], 0
    while True:
        nodes = boosting.tree_nodes(spark, model, os.path.join(work, f"valid_model_{rounds}")).cache()
        values = boosting.leaf_values(nodes, model.treeWeights)
        margins = boosting.margins_by_round(model, valid, values, since=seen).checkpoint(eager=True)
        stretches.append((seen, margins, boosting.round_aucs(margins, seen)))
        curve = boosting.with_best(reduce(DataFrame.union, [aucs for _, _, aucs in stretches]), params.patience)
        best = curve.where("best").first()
        best_round = int(best["round"]) if best is not None else 1
        if best_round + params.patience <= rounds or rounds >= params.max_rounds:
            break
        seen = rounds
        rounds = min(params.max_rounds, max(best_round + params.patience, rounds + params.more_rounds))
        model = boosting.extend(model, fit_rows, rounds, params)
    last = min(best_round + params.patience, rounds)
    curve = curve.where(F.col("round") <= last)

    before, margins, _ = [stretch for stretch in stretches if stretch[0] < best_round][-1]
    scored = margins.select("id", "label", boosting.probability(F.get("margins", F.lit(best_round - 1 - before))).alias("score"))
    scored = scored.checkpoint()
    tuned = best_threshold(threshold_curve(scored)).first()

    # The second model sees all labelled days, so its category rates count them all.
    final = data.drop(*codes).withColumnsRenamed({f"{c}_all": c for c in codes})
    labelled = boosting.assemble(final.where(in_train), names)
    refit = boosting.fit(labelled, best_round, params)
    refit_nodes = boosting.tree_nodes(spark, refit, os.path.join(work, "refit_model"))
    loss = boosting.loss_by_round(boosting.margins_by_round(
        refit, labelled, boosting.leaf_values(refit_nodes, refit.treeWeights))).checkpoint()
    test = boosting.assemble(final.where(~in_train), names, keep=("id",))
    test_scores = refit.transform(test).select(
        "id", vector_to_array("probability")[1].alias("probability")).checkpoint(eager=True)

    validated = boosting.split_counts(nodes, names, best_round).withColumnRenamed("splits", "validation_splits")
    refitted = boosting.split_counts(refit_nodes, names).withColumnRenamed("splits", "refit_splits")
    importance = validated.join(refitted, "feature").withColumn(
        "importance", (F.col("validation_splits") + F.col("refit_splits")) / 2).checkpoint(eager=True)
    return ModelRun(best_round, float(best["auc"]) if best is not None else float("nan"),
                    float(tuned["threshold"]), float(tuned["f1"]), float(tuned["positive_rate"]),
                    rounds, curve, test_scores, importance, loss, scored)


def click_model_run(spark: SparkSession, base_dir: str, cfg: FeatureConfig = FULL,
                    params: boosting.BoostParams = boosting.BoostParams(),
                    valid_day=config.VALIDATION_DAY) -> ModelRun:
    """The model run for these input files and settings, trained once per session."""
    key = (checkpoint_root(spark), tables.stored_files(spark, base_dir, "train_impressions", "test_impressions"),
           cfg, params, valid_day)
    return run_cache(key, lambda: train_click_model(spark, base_dir, cfg, params, valid_day))


def click_model_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    run = click_model_run(spark, base_dir)
    return spark.createDataFrame(
        [(run.best_round, run.auc, run.threshold, run.f1, run.positive_rate)],
        "best_round int, auc double, threshold double, f1 double, positive_rate double")


def validation_auc_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_model_run(spark, base_dir).curve


def click_prediction_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    run = click_model_run(spark, base_dir)
    template = tables.read_table(spark, base_dir, "submission_template")
    target = out_dir or new_work_dir(spark, "click_predictions")
    run.importance.write.option("header", True).csv(os.path.join(target, "feature_importances"))
    return write_prediction_files(template, run.test_scores, run.threshold, run.auc, run.f1, target)


def feature_importance_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    imp = click_model_run(spark, base_dir).importance.select("feature", "importance")
    # One row per feature: a bounded table, ranked in one window.
    return imp.withColumn("rank", F.rank().over(Window.orderBy(F.desc("importance"))).cast("int"))


def refit_training_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """(round, log_loss): how the final fit still improves on its labelled rows."""
    return click_model_run(spark, base_dir).training_loss


def feature_family(name: str) -> str | None:
    """The family that a feature of the matrix belongs to; None for codes, counts and times."""
    marks = {"_prev_day_": "history", "_emb_": "embeddings"}
    if name.startswith("cross_"):
        return "crosses"
    if name.endswith("_exposure_ts_gap"):
        return "prev_gaps" if re.search(r"_prev\d+_exposure_ts_gap$", name) else "next_gaps"
    return next((family for mark, family in marks.items() if mark in name), None)


def feature_family_ablation(spark: SparkSession, base_dir: str, cfg: FeatureConfig = FULL, params: boosting.BoostParams = boosting.BoostParams(),
                            valid_day=config.VALIDATION_DAY, rounds: int = ABLATION_ROUNDS) -> DataFrame:
    """(left_out, features, auc, auc_drop): validation AUC without each feature family, and with all ('none').

    Every model has the same rows, settings, seed and number of rounds. They are fitted side by
    side on one stored matrix and differ only in the features that they are shown.
    """
    names = feature_columns(cfg)
    families = [feature_family(n) for n in names]
    data = model_inputs(spark, base_dir, cfg, params, valid_day).where("split = 'train'")
    rows = boosting.assemble(data, names, keep=("id", "label", "day")).withColumnRenamed("features", "all_features")
    rows = materialise(rows)
    fit_rows, valid = rows.where(F.col("day") < F.lit(valid_day)), rows.where(F.col("day") == F.lit(valid_day))

    def score(left_out: str) -> DataFrame:
        shown = [n for n, family in enumerate(families) if family != left_out]
        slicer = VectorSlicer(inputCol="all_features", outputCol="features", indices=shown)
        model = boosting.fit(slicer.transform(fit_rows).select("id", "label", "features"), rounds, params)
        scored = model.transform(slicer.transform(valid)).select("label", vector_to_array("probability")[1].alias("score"))
        return roc_auc(scored).select(F.lit(left_out).alias("left_out"), F.lit(len(shown)).alias("features"), "auc").checkpoint()

    with ThreadPoolExecutor(FITS_AT_A_TIME) as pool:
        parts = list(pool.map(score, ["none", *dict.fromkeys(filter(None, families))]))
    whole = parts[0].select(F.col("auc").alias("__whole"))
    return reduce(DataFrame.union, parts).crossJoin(F.broadcast(whole)).select(
        "left_out", "features", "auc", (F.col("__whole") - F.col("auc")).alias("auc_drop"))


def segment_quality(scored: DataFrame, earlier: DataFrame) -> DataFrame:
    """(segment, value, impressions, clicked, mean_probability, auc) of (deviceid, newsid, pos, label, score).

    Segments are all rows, devices and articles that ``earlier`` holds or not, and each position.
    """
    rows = scored
    for column in ("deviceid", "newsid"):
        seen = earlier.select(F.col(column).alias("__seen")).distinct()
        rows = rows.join(seen, F.col(column) == F.col("__seen"), "left").withColumn(
            f"__{column}", F.when(F.col("__seen").isNotNull(), "known").otherwise("new")).drop("__seen")
    segments = {"all": F.lit("all"), "device": F.col("__deviceid"), "article": F.col("__newsid"), "pos": F.col("pos").cast("string")}
    entries = F.inline(F.array(*[F.struct(F.lit(name).alias("segment"), value.alias("value")) for name, value in segments.items()]))
    rows = rows.select("label", "score", entries).checkpoint()
    totals = rows.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("clicked"),
                                                  F.avg("score").alias("mean_probability"))
    return totals.join(roc_auc(rows, by=["segment", "value"]).select("segment", "value", "auc"), ["segment", "value"])


def click_model_segment_report(spark: SparkSession, base_dir: str, valid_day=config.VALIDATION_DAY) -> DataFrame:
    """Where the click model is weak: its quality on the validation day by device, article and position."""
    run = click_model_run(spark, base_dir, valid_day=valid_day)
    train = train_with_days(spark, base_dir).select("id", "day", "deviceid", "newsid", "pos")
    scored = run.valid_scores.join(train.drop("day"), "id")
    return segment_quality(scored, train.where(F.col("day") < F.lit(valid_day)))
