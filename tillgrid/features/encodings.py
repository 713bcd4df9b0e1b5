"""Mean (target) encodings: monthly target means per group of panel cells, and their lags."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, CITY, ITEM, SHOP, SUB_TYPE, TARGET, TYPE
from tillgrid.features.history import UNITS_BY_SHOP, collect_map
from tillgrid.features.panel import Panel
from tillgrid.functions.numbers import TARGET_RANGE, net_sum, null_to_zero
from tillgrid.functions.windows import lag_name, lag_by_months
from tillgrid.operators.joins import Lookup
from tillgrid.operators.nulls import all_not_null
from tillgrid.operators.partitioning import repartition_by_keys


@dataclass(frozen=True)
class MeanEncoding:
    """A target mean grouped by month and ``keys``, with the given lags.

    The mean is unsmoothed and includes zero-sales cells and the current cell. It is null when any
    key is null and in the forecast month. A lag takes the mean from the same shop-item pair's cell
    that many months earlier. It is null if that cell doesn't exist, even if its group had a mean.
    """

    name: str
    keys: tuple[str, ...]
    lags: tuple[int, ...] = (1,)

    def __post_init__(self) -> None:
        if any(lag < 1 for lag in self.lags):
            raise ValueError(f"lags must be at least one month: {self}")
        if ITEM in self.keys and len(self.keys) > 2:
            raise ValueError(
                f"an item can be combined with only one shop column: {self}"
            )

    @property
    def shop_key(self) -> str | None:
        """The shop column that an item-level encoding also groups by, if any."""
        return next((key for key in self.keys if key != ITEM), None)

    def outputs(self, same_month: bool = True) -> dict[str, int]:
        """Map each output column name to its lag in months."""
        lags = (0, *self.lags) if same_month else self.lags
        return {lag_name(self.name, lag): lag for lag in lags}


SEASONAL_LAGS = (1, 2, 3, 6, 12)

# Grouping keys and lags for the published feature tables, in column order.
STANDARD_ENCODINGS = (
    MeanEncoding("date_avg_item_cnt", ()),
    MeanEncoding("date_item_avg_item_cnt", (ITEM,), SEASONAL_LAGS),
    MeanEncoding("date_shop_avg_item_cnt", (SHOP,), SEASONAL_LAGS),
    MeanEncoding("date_item_category_avg_item_cnt", (CATEGORY,)),
    MeanEncoding("date_shop_item_category_avg_item_cnt", (SHOP, CATEGORY)),
    MeanEncoding("date_shop_item_type_avg_item_cnt", (SHOP, TYPE)),
    MeanEncoding("date_shop_item_sub_type_avg_item_cnt", (SHOP, SUB_TYPE)),
    MeanEncoding("date_city_avg_item_cnt", (CITY,)),
    MeanEncoding("date_item_city_avg_item_cnt", (ITEM, CITY)),
    MeanEncoding("date_item_type_avg_item_cnt", (TYPE,)),
    MeanEncoding("date_item_sub_type_avg_item_cnt", (SUB_TYPE,)),
)


def lag_columns(encodings: Sequence[MeanEncoding]) -> list[str]:
    """Return the lag column names for the given encodings."""
    return [
        name for encoding in encodings for name in encoding.outputs(same_month=False)
    ]


def add_mean_encodings(
    panel: Panel,
    encodings: Sequence[MeanEncoding] = STANDARD_ENCODINGS,
    same_month: bool = True,
) -> Panel:
    """Add each encoding's output columns to the panel.

    Group totals come from cells with sales, and group size is shop count times item count, so
    zero-sales cells are never scanned. Same-month means leak the cell's own target, so disable
    ``same_month`` when building model inputs.
    """
    group_encodings = [encoding for encoding in encodings if ITEM not in encoding.keys]
    if group_encodings:
        has_item_encodings = len(group_encodings) < len(encodings)
        panel = (
            panel.checkpointed_by_item() if has_item_encodings else panel.checkpointed()
        )
    base_panel = panel
    get_shop_lookup = functools.cache(lambda: Lookup.keep(base_panel.shop_months()))
    for encoding in encodings:
        output_lags = encoding.outputs(same_month)
        months_back = {
            _staging_column_name(name): lag for name, lag in output_lags.items()
        }
        if {ITEM, SHOP} <= set(encoding.keys):
            panel = panel.with_own_history(F.col(UNITS_BY_SHOP), months_back)
        elif ITEM in encoding.keys:
            panel = _with_item_means(
                panel, get_shop_lookup(), encoding.shop_key, months_back
            )
        panel = panel.with_columns(
            {
                name: _cell_mean(panel, encoding, name, lag)
                for name, lag in output_lags.items()
            }
        )

    if not group_encodings:
        return panel
    keys = sorted(
        {key for encoding in group_encodings for key in encoding.keys} or {SHOP}
    )
    means_df = _compute_group_means(
        _compute_group_totals(base_panel.items, get_shop_lookup(), keys),
        group_encodings,
        keys,
    )
    staging_cols = [
        _staging_column_name(name)
        for encoding in group_encodings
        for name in encoding.outputs(same_month)
    ]
    return panel.with_group_values(means_df.select(BLOCK, *keys, *staging_cols), keys)


def add_overall_mean(panel: Panel, keys: Sequence[str], output_col: str) -> Panel:
    """Add the target mean over all months, grouped by ``keys`` (shop columns or item codes)."""
    panel = panel.checkpointed()
    window = Window.partitionBy(*keys)
    totals_df = _compute_group_totals(
        panel.items, Lookup.measure(panel.shop_months()), list(keys)
    )
    labelled_count = F.when(panel.timeline.in_history(), F.col("cells"))
    mean = F.when(
        all_not_null(keys),
        F.sum("total").over(window) / F.sum(labelled_count).over(window),
    )
    panel = panel.with_group_values(
        totals_df.select(BLOCK, *keys, mean.alias(_staging_column_name(output_col))),
        keys,
    )
    return panel.with_columns({output_col: F.col(_staging_column_name(output_col))})


def add_item_mean(panel: Panel, output_col: str, months_back: int) -> Panel:
    """Add the item's lagged target mean over all shops, even if the pair had no cell that month."""
    shop_lookup = Lookup.measure(panel.shop_months())
    panel = _with_item_means(
        panel, shop_lookup, None, {_staging_column_name(output_col): months_back}
    )
    return panel.with_columns({output_col: F.col(_staging_column_name(output_col))})


def _staging_column_name(name: str) -> str:
    """Return the temporary name of an output column while staged in the item or shop table."""
    return f"_{name}"


def _clip_target(units: Column) -> Column:
    """Clip ``units`` to the target range, evaluating it once. Nulls become the lower bound."""
    return F.least(F.greatest(units, F.lit(TARGET_RANGE[0])), F.lit(TARGET_RANGE[1]))


def _cell_mean(
    panel: Panel, encoding: MeanEncoding, output_col: str, lag: int
) -> Column:
    mean = F.col(_staging_column_name(output_col))
    if encoding.keys == (ITEM,):
        mean = null_to_zero(mean)
    elif {ITEM, SHOP} <= set(encoding.keys):
        mean = _clip_target(mean[F.col(SHOP)])
    elif ITEM in encoding.keys:
        mean = F.when(
            F.isnotnull(encoding.shop_key), null_to_zero(mean[F.col(encoding.shop_key)])
        )
    return F.when(panel.presence.had_cell(lag), mean)


def _with_item_means(
    panel: Panel,
    shop_lookup: Lookup,
    shop_key: str | None,
    months_back: Mapping[str, int],
) -> Panel:
    """Stage each item-month's mean over all shops, or a map of means keyed by ``shop_key``.

    Each item-month row already contains its units, so only the month's shops need to be joined.
    """
    units_by_shop = F.col(UNITS_BY_SHOP)

    def sum_clipped(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + _clip_target(value)
        )

    def compute_group_mean(_: Column, shop_ids: Column) -> Column:
        return sum_clipped(
            F.transform(shop_ids, lambda shop_id: units_by_shop[shop_id])
        ) / F.size(shop_ids)

    shop_months_df = (
        shop_lookup.table.coalesce(1) if shop_lookup.is_small else shop_lookup.table
    )
    if shop_key:
        shop_groups = shop_months_df.filter(F.isnotnull(shop_key)).groupBy(
            BLOCK, shop_key
        )
        shop_groups = shop_groups.agg(
            F.sort_array(F.collect_list(SHOP)).alias("members")
        )
        months_df = shop_groups.groupBy(BLOCK).agg(
            collect_map(shop_key, "members").alias("_shops")
        )
        mean = F.map_filter(
            F.transform_values("_shops", compute_group_mean), lambda _, value: value > 0
        )
    else:
        months_df = shop_months_df.groupBy(BLOCK).agg(F.count("*").alias("_shops"))
        mean = sum_clipped(F.map_values(units_by_shop)) / F.col("_shops")
    items_df = replace(shop_lookup, table=months_df).join_to(
        panel.items, [BLOCK], row_id=[ITEM]
    )
    panel = replace(panel, items=items_df).with_own_history(mean, months_back)
    return replace(panel, items=panel.items.drop("_shops"))


def _compute_group_means(
    totals_df: DataFrame, encodings: Sequence[MeanEncoding], keys: list[str]
) -> DataFrame:
    """Compute each encoding's means and lags by rolling up monthly totals from the finest grain.

    The windows process (shops x categories) rows per month, regardless of item or sales volume.
    """
    mean_exprs, lag_exprs = {}, {}
    for encoding in encodings:
        window = Window.partitionBy(BLOCK, *encoding.keys)
        mean = F.sum("total").over(window) / F.sum("cells").over(window)
        mean_exprs[_staging_column_name(encoding.name)] = F.when(
            all_not_null(encoding.keys), mean
        )
        for name, lag in encoding.outputs(same_month=False).items():
            lag_exprs[_staging_column_name(name)] = lag_by_months(
                _staging_column_name(encoding.name), lag, keys
            )
    monthly_means_df = repartition_by_keys(totals_df, BLOCK).withColumns(mean_exprs)
    return repartition_by_keys(monthly_means_df, *keys).withColumns(lag_exprs)


def _compute_group_totals(
    items_df: DataFrame, shop_lookup: Lookup, keys: list[str]
) -> DataFrame:
    """Compute the target sum and cell count, grouped by month and ``keys``."""
    item_keys = [key for key in keys if key in items_df.columns]
    item_counts_df = items_df.groupBy(BLOCK, *item_keys).agg(
        F.count("*").alias("cells")
    )
    cell_counts_df = shop_lookup.join_to(item_counts_df, [BLOCK], "inner").select(
        BLOCK, *keys, "cells"
    )
    cell_sales_df = shop_lookup.join_to(
        _get_cells_with_sales(items_df, item_keys), [SHOP, BLOCK], "inner"
    )
    return (
        cell_counts_df.unionByName(
            cell_sales_df.select(BLOCK, *keys, TARGET), allowMissingColumns=True
        )
        .groupBy(BLOCK, *keys)
        .agg(net_sum(TARGET).alias("total"), F.sum("cells").alias("cells"))
    )


def _get_cells_with_sales(items_df: DataFrame, item_keys: list[str]) -> DataFrame:
    """Explode item-months into one row per cell with sales, including the clipped target."""
    cells_df = items_df.select(
        BLOCK, *item_keys, F.explode(UNITS_BY_SHOP).alias(SHOP, TARGET)
    )
    return cells_df.withColumn(TARGET, _clip_target(F.col(TARGET)))
