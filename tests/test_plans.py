"""Physical plans of the pure jobs: no cartesian products or nested-loop joins, Python only where
the job needs it, and filters and column pruning reaching the Parquet scans."""

import re

import pytest

from placeworks.plans import content, places, reviews
# Jobs whose Python step is part of the design: Unicode folding and a caller-supplied translator.
PYTHON_ALLOWED = {"review_text_clean", "review_text_compact"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(reviews.reviews_top_n(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
