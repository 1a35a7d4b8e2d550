"""Benchmark constants shared by every job.

The values define the benchmark protocol: changing them changes which rows are
train, test, seed and ground truth, so results are only comparable between runs
that use the same values.
"""

from __future__ import annotations

# Cold-start levels: percent of a user's held-out rows shown to a recommender as seeds.
K_LEVELS: tuple[int, ...] = (0, 5, 10, 20, 30, 50, 75, 90)

# Seed of every hash-derived order (split, seed permutation, user cap, sampling).
SEED = 42

# A user is active with at least this many reviews.
MIN_USER_REVIEWS = 14

# Percent of each active user's reviews held out for test.
TEST_PCT = 20

# A test user is evaluated with at least this many non-null test ratings.
MIN_RATED_TEST_ROWS = 5

# Ratings at or above this value are relevant.
RELEVANT_RATING = 4.0

# Length of every recommendation list.
TOP_K = 10

# Publisher headings deleted from descriptions, whole words, case-sensitive, in this order.
BOILERPLATE_PHRASES: tuple[str, ...] = (
    "Review",
    "About the Author",
    "From the Author",
    "From the Back Cover",
    "Product Description",
    "Praise for",
)

# Characters of cleaned description kept per book.
MAX_DESCRIPTION_CHARS = 500

# Explicit-rating factor model.
ALS_RANK = 30
ALS_MAX_ITER = 10
ALS_REG = 0.09

# Fold-in of a cold-start user: G = sum c y y^T + FOLD_IN_REG I, c = 1 + FOLD_IN_ALPHA r.
FOLD_IN_REG = 0.01
FOLD_IN_ALPHA = 40.0

# Hybrid two-tower model.
TWO_TOWER_HIDDEN = 512
TWO_TOWER_OUT = 128
TWO_TOWER_PREF_DROPOUT = 0.5
TWO_TOWER_LAYER_DROPOUT = 0.2
TWO_TOWER_BATCH = 1024
TWO_TOWER_LR = 1e-3
TWO_TOWER_EPOCHS = 20

# Models the summary pivot reports, in column order.
SUMMARY_MODELS: tuple[str, ...] = ("als", "dropoutnet", "semantic", "popularity")

# Metrics the analysis stage reports.
METRICS: tuple[str, ...] = ("recall", "ndcg")
