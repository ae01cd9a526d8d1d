"""Scoring impressions as they arrive, what each feature family adds, and quality by segment."""

from __future__ import annotations

import datetime
import os
from clickforge.plans import model_jobs
from clickforge.sources.schemas import TRAIN_IMPRESSIONS


def test_quality_by_segment(spark):
    # Made-up scores: right on the known device, reversed on the new one.
    rows = [("a", "x", 0, 1, 0.9), ("a", "x", 0, 0, 0.2), ("b", "x", 1, 1, 0.1), ("b", "y", 1, 0, 0.3), ("b", "y", 2, 0, 0.3)]
    scored = spark.createDataFrame(rows, "deviceid string, newsid string, pos int, label int, score double")
    earlier = spark.createDataFrame([("a", "x"), ("a", "z")], "deviceid string, newsid string")
    got = {(r.segment, r.value): (r.impressions, r.clicked, r.auc) for r in model_jobs.segment_quality(scored, earlier).collect()}
    assert got == {("all", "all"): (5, 2, 0.5), ("device", "known"): (2, 1, 1.0), ("device", "new"): (3, 1, 0.0), ("article", "known"): (3, 2, 0.5),
                   ("article", "new"): (2, 0, None), ("pos", "0"): (2, 1, 1.0), ("pos", "1"): (2, 1, 0.0), ("pos", "2"): (1, 0, None)}
