"""Feature table for the demand models. To avoid leakage, no feature uses same-month data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, SHOP
from tillgrid.features.builder import FeatureBuilder, FeatureOptions
from tillgrid.features.encodings import STANDARD_ENCODINGS, MeanEncoding, lag_columns
from tillgrid.features.recency import ITEM_AGE, PAIR_AGE, SINCE_LAST
from tillgrid.features.trends import PRICE_TREND, REVENUE_TREND
from tillgrid.functions.dates import month_of_year
from tillgrid.functions.numbers import clip, null_to_zero
from tillgrid.operators.nulls import zero_fill
from tillgrid.sources.tables import Inputs
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline

# The mean of a single cell is its target, so the item-shop encoding gives the pair's lagged units.
MODEL_ENCODINGS = (
    *STANDARD_ENCODINGS,
    MeanEncoding("pair_item_cnt", (ITEM, SHOP), (1, 2, 3)),
)

ITEM_MEAN_LAST_MONTH = "date_item_avg_item_cnt_lagged_1"

# Trend and recency features, independent of which encodings a model uses.
CONTEXT_FEATURES = (
    "price_move",
    "revenue_move",
    "is_new_item",
    "is_new_in_shop",
    "is_back_after_gap",
    "log_item_age",
)
# Demand is multiplicative in item popularity, shop size and shop preference. A linear combination
# of mean encodings can't express that, so these features supply the products.
INTERACTION_FEATURES = (
    "expected_units",
    "log_expected_units",
    "expected_without_season",
    "expected_in_second_month",
    "expected_in_december",
)
MODEL_FEATURES = (
    *lag_columns(MODEL_ENCODINGS),
    *CONTEXT_FEATURES,
    *INTERACTION_FEATURES,
)

_DECEMBER = 11
_MATURE_ITEM_AGE = 12
_EXPECTED_UNITS_LOG_OFFSET = 0.02


def model_cells(inputs: Inputs, timeline: Timeline = DEFAULT_TIMELINE) -> DataFrame:
    """Build the leak-free feature table after the warm-up, with no nulls in ``MODEL_FEATURES``."""
    options = FeatureOptions(timeline, MODEL_ENCODINGS, leak_free=True)
    panel = FeatureBuilder(inputs, options).build().checkpointed()
    cells = zero_fill(panel.cells().filter(timeline.after_warm_up()))
    derived = _context_features() | _interaction_features()
    return cells.withColumns(
        {name: null_to_zero(derived[name].cast("double")) for name in derived}
    )


def _context_features() -> dict[str, Column]:
    item_age = F.col(ITEM_AGE)
    return {
        # Clip relative changes to +/-100%, since a near-zero baseline produces extreme values.
        "price_move": clip(F.col(PRICE_TREND), (-1.0, 1.0)),
        "revenue_move": clip(F.col(REVENUE_TREND), (-1.0, 1.0)),
        "is_new_item": item_age == 0,
        "is_new_in_shop": (F.col(PAIR_AGE) == 0) & (item_age > 0),
        "is_back_after_gap": F.col(SINCE_LAST) > 1,
        "log_item_age": F.log1p(F.least(item_age, F.lit(_MATURE_ITEM_AGE))),
    }


def _interaction_features() -> dict[str, Column]:
    chain_mean = F.col("date_avg_item_cnt_lagged_1")
    shop_weight = F.coalesce(
        F.try_divide(
            "date_shop_item_type_avg_item_cnt_lagged_1",
            "date_item_type_avg_item_cnt_lagged_1",
        ),
        F.try_divide("date_shop_avg_item_cnt_lagged_1", chain_mean),
    )
    expected_units = F.col(ITEM_MEAN_LAST_MONTH) * shop_weight
    return {
        "expected_units": expected_units,
        "log_expected_units": F.log(expected_units + _EXPECTED_UNITS_LOG_OFFSET),
        "expected_without_season": F.try_divide(expected_units, chain_mean),
        "expected_in_second_month": F.when(F.col(ITEM_AGE) == 1, expected_units),
        "expected_in_december": F.when(
            month_of_year(F.col(BLOCK)) == _DECEMBER, expected_units
        ),
    }
