"""Fixed settings shared by the operators.

These values define the product's behaviour: the anchor token, the default thresholds
for tokens without parameters, the model's feature order and the indicator lengths.
"""

from __future__ import annotations

import datetime as _dt

# The market-wide volatility input is taken from this token's bars.
ANCHOR_TOKEN = "BTC"

# Defaults for tokens that have no row in token_params.
DEFAULT_LABEL_MOVE = 0.018
DEFAULT_MIN_PROBABILITY = 0.52

# The nine model features, in the order the model consumes them.
FEATURES = (
    "return_1",
    "return_3",
    "return_12",
    "bb_position",
    "volume_ratio",
    "anchor_vol_1",
    "anchor_vol_3",
    "trend",
    "volatility_regime",
)

RETURN_PERIODS = (1, 3, 12)
EMA_SPAN = 50
BAND_ROWS = 12
BAND_WIDTH_K = 2.0
REGIME_ROWS = 24
VOLUME_ROWS = 12
LABEL_HORIZON = 3
EPS = 1e-9

# Rows of history a feature row needs: 11 for the band, 23 more for the regime mean,
# one more for the training lag.
FEATURE_HISTORY_ROWS = 35

# The recursive EMA forgets its start at rate (1 - 2/51) per row.  After this many rows
# the start's weight is (49/51)**2048 < 1e-35, so a block that begins this many rows early
# nearly always guesses its first value to the bit.
EMA_WARMUP_ROWS = 2048

# The run clock of the batch jobs: the end of the stored data.  Jobs take ``as_of`` as a
# parameter and never read the wall clock, so reruns give the same results.
RUN_AS_OF = _dt.datetime(2026, 12, 1, 0, 0, 0)

# Freshness and refresh windows of the bar store.
STALE_AFTER = _dt.timedelta(hours=2)
BOOTSTRAP_DAYS = 1461
REFRESH_DAYS = 7

# Minimum complete training rows for a token to get a model.
MIN_TRAIN_ROWS = 100

# Boosted-tree settings for one model per token.
GBT_PARAMS = dict(
    maxIter=150,
    maxDepth=4,
    stepSize=0.03,
    subsamplingRate=0.8,
    featureSubsetStrategy="0.8",
    minInstancesPerNode=12,
    seed=42,
)
SPLIT_TEST_FRACTION = 0.25
SPLIT_SEED = 42

# How far back the backtest of the scan reaches.
BACKTEST_SPAN = _dt.timedelta(days=7)

# How many of the newest articles of each search response are considered.
ARTICLES_PER_RESPONSE = 10
FEED_ROWS = 10
SHORT_TITLE_CHARS = 55
