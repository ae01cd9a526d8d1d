"""The click model run on a reduced feature set: early stopping, threshold, refit and
outputs. The full feature set is exercised by the entry-point checks."""

from __future__ import annotations

import datetime
import math
import os
import random
import tempfile

import numpy as np
import pytest
from clickforge.operators.metrics import roc_auc


def test_scores_are_moved_once_for_the_auc_of_each_round(spark):
    scored = spark.range(3000).selectExpr("id", "CAST(id % 3 = 0 AS DOUBLE) AS label", "CAST(id % 5 AS INT) AS round", "(id * 37 % 101) / 7.0 AS score")
    few, many = (roc_auc(scored, by=["round"], few_ties=few) for few in (True, False))
    assert sorted(few.collect()) == sorted(many.collect())

    plan = roc_auc(scored, by=["round"], few_ties=True)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "__s#" in line]
