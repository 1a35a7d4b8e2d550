"""Catalogue, validation, preparation-size, factor-profile and baseline-sweep queries against their SQL forms."""

from __future__ import annotations

import os

import pytest

from coldrank.operators import catalogue, profiles, sweep
from coldrank.plans import catalog, preprocess
from coldrank.sources import reviews
from conftest import assert_same_rows, data_root, duck

CASES = [
    ("review_validation", reviews.REVIEW_VALIDATION_SQL),
    ("meta_source_extract", reviews.META_SOURCE_EXTRACT_SQL),
    ("boilerplate_coverage", catalogue.BOILERPLATE_COVERAGE_SQL),
    ("meta_seen_items", catalogue.META_SEEN_ITEMS_SQL),
    ("item_text_clean", catalogue.ITEM_TEXT_CLEAN_SQL),
    ("item_table", catalogue.ITEM_TABLE_SQL),
    ("preprocess_job", preprocess.PREPROCESS_JOB_SQL),
    ("dataset_stats", preprocess.DATASET_STATS_SQL),
    ("item_factor_table", profiles.ITEM_FACTOR_TABLE_SQL),
    ("user_mean_factor", profiles.USER_MEAN_FACTOR_SQL),
    ("mean_seed_factor", profiles.MEAN_SEED_FACTOR_SQL),
    ("foldin_gram", profiles.FOLDIN_GRAM_SQL),
    ("ratio_sweep_item_mean", sweep.RATIO_SWEEP_ITEM_MEAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, sql):
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(catalog, name)(spark, d), sql, duck(d))


def test_item_mean_sweep_rejects_full_holdout(spark, sf001):
    from coldrank.operators.split import active_user_split
    from coldrank.sources.reviews import read_reviews
    with pytest.raises(ValueError, match="1..99"):
        sweep.item_mean_sweep(active_user_split(read_reviews(spark, sf001)), pcts=(50, 100))
