"""Defaults of the click-log jobs: local time, day folds, key sets and model settings.

Everything here is a plain value that the operators take as a parameter; the jobs in
``clickforge.plans`` pass these defaults.
"""

from __future__ import annotations

import datetime as _dt

# The service's local time is UTC+08:00; a "day" is a calendar date there.
LOCAL_UTC_OFFSET_MS = 8 * 3600 * 1000

# Labelled impressions cover March 8-10, 2025; unlabelled ones March 11.
# Stray rows from the last hour of the previous day are folded onto the split's first day.
TRAIN_DAY_FOLD = {_dt.date(2025, 3, 7): _dt.date(2025, 3, 8)}
TEST_DAY_FOLD = {_dt.date(2025, 3, 10): _dt.date(2025, 3, 11)}
FIRST_DAY = _dt.date(2025, 3, 8)          # no previous day: history features are null
VALIDATION_DAY = _dt.date(2025, 3, 10)    # held-out day of the temporal split

# The eleven category columns (raw names); lng_lat is the derived location key.
CATEGORY_COLUMNS = (
    "deviceid", "newsid", "pos", "app_version", "device_vendor",
    "netmodel", "osversion", "device_version", "lng", "lat", "lng_lat",
)

# Key sets of the previous-day history features.
HISTORY_KEY_SETS = (("deviceid",), ("pos", "deviceid"))

# Key sets of the exposure-gap features.
GAP_KEY_SETS = (
    ("deviceid",), ("newsid",), ("lng_lat",),
    ("pos", "deviceid"), ("pos", "newsid"), ("pos", "lng_lat"), ("pos", "device_vendor"),
    ("pos", "deviceid", "lng_lat"), ("pos", "device_vendor", "lng_lat"),
    ("netmodel", "deviceid"), ("pos", "netmodel", "deviceid"),
    ("netmodel", "lng_lat"), ("deviceid", "lng_lat"),
    ("netmodel", "deviceid", "lng_lat"), ("pos", "netmodel", "lng_lat"),
    ("pos", "netmodel", "deviceid", "lng_lat"),
)
GAP_OFFSETS = (1, 2, 3, 5, 10)
# Columns with many values; key sets that share one are handled together.
GAP_ANCHORS = ("deviceid", "newsid", "lng_lat")

# Width of the time buckets that split one key's impressions over several tasks in the
# gap windows. A bucket holds at most this many distinct milliseconds of one key.
GAP_BUCKET_MS = 60 * 60 * 1000

# Columns crossed pairwise for the second-order statistics.
CROSS_COLUMNS = ("deviceid", "newsid", "pos", "netmodel", "lng_lat")

# (entity, context) pairs embedded both ways.
EMBEDDING_PAIRS = (
    ("deviceid", "newsid"), ("deviceid", "lng_lat"),
    ("newsid", "lng_lat"), ("pos", "deviceid"),
)
EMBEDDING_SIZE = 8
EMBEDDING_WINDOW = 5
EMBEDDING_MIN_COUNT = 5
EMBEDDING_SEED = 2019

# Decision threshold grid: 0.05 + s * 0.002 for s = 0..200.
THRESHOLD_START = 0.05
THRESHOLD_STEP = 0.002
THRESHOLD_STEPS = 201

# Early stopping of the boosted trees on validation AUC.
PATIENCE_ROUNDS = 200
MAX_ROUNDS = 5000
