"""Reach sketches against exact counts, and vectors of articles that weren't learned."""

from __future__ import annotations

import numpy as np

from clickforge.plans import news_jobs
from tests.oracle import duck


def test_reach_is_close_to_exact(spark, sf001):
    got = {(r.newsid, r.day): r for r in news_jobs.news_reach_to_date(spark, sf001).collect()}
    exact = duck(sf001, news_jobs.NEWS_REACH_EXACT_SQL)
    assert len(got) == len(exact)
    off = []
    for r in exact.itertuples():
        own = got[r.newsid, r.day.date()]
        assert own.impressions_to_date == r.impressions_to_date
        off.append(abs(own.devices_estimate - r.devices_estimate) - max(1, 0.05 * r.devices_estimate))
    assert np.mean(np.array(off) <= 0) >= 0.99


def test_related_articles_do_not_depend_on_blocks(spark, sf0001):
    whole = news_jobs.related_articles(spark, sf0001).collect()
    assert whole and sorted(news_jobs.related_articles(spark, sf0001, block=2, task_pairs=500).collect()) == sorted(whole)
