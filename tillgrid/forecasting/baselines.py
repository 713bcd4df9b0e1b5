"""Baseline forecasts that require no training and that any model should outperform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, PAIR, SHOP, TARGET
from tillgrid.features.encodings import MeanEncoding, add_item_mean, add_mean_encodings
from tillgrid.features.panel import Panel
from tillgrid.functions.numbers import clip, null_to_zero, root_mean_squared


def evaluate_naive_baselines(panel: Panel) -> DataFrame:
    """Compute the RMSE of four naive forecasts for each month after the warm-up.

    The forecasts are zero, the pair's units lagged by 1 and 12 months, and the item's mean in the
    previous month. A forecast defaults to zero if its source cells are missing.
    """
    panel = add_mean_encodings(
        panel, [MeanEncoding("own", (ITEM, SHOP), (1, 12))], same_month=False
    )
    cells = add_item_mean(panel, "item_mean", months_back=1).cells()
    forecasts = {
        "rmse_zero": F.lit(0),
        "rmse_last_month": null_to_zero("own_lagged_1"),
        "rmse_last_year": null_to_zero("own_lagged_12"),
        "rmse_item_mean": null_to_zero("item_mean"),
    }
    rmse_cols = [
        root_mean_squared(forecasts[name] - F.col(TARGET)).alias(name)
        for name in forecasts
    ]
    eval_cells = cells.filter(
        panel.timeline.after_warm_up() & panel.timeline.in_history()
    )
    return eval_cells.groupBy(BLOCK).agg(F.count("*").alias("cell_count"), *rmse_cols)


def forecast_exponential_smoothing(
    panel: Panel, test_pairs: DataFrame, alpha: float = 0.3
) -> DataFrame:
    """Forecast each test pair's units by exponential smoothing, or 0 if it has no history.

    The first cell initializes the level, and each later one updates it with smoothing factor ``alpha``.
    """

    def update_level(level: Column, cell: Column) -> Column:
        return F.coalesce(alpha * cell[TARGET] + (1 - alpha) * level, cell[TARGET])

    cells = panel.for_items(test_pairs).cells().filter(panel.timeline.in_history())
    # A pair has at most one cell per month.
    sorted_history = F.sort_array(F.collect_list(F.struct(BLOCK, TARGET)))
    levels = cells.groupBy(ITEM, SHOP).agg(
        F.count("*").cast("int").alias("history_cells"),
        clip(
            F.aggregate(sorted_history, F.lit(None).cast("double"), update_level)
        ).alias("forecast"),
    )
    forecasts = test_pairs.join(levels, list(PAIR), "left").fillna(
        0, ["history_cells", "forecast"]
    )
    return forecasts.select(*test_pairs.columns, "history_cells", "forecast")
