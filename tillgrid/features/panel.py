"""The dense month x shop x item panel, factorized into an item table and a shop table.

The panel has a cell for every combination of shop and item active in a month, so it has several
times more rows than the sales table and, with its features, many more columns. Every feature is
defined per item-month, shop-month or small group, so ``Panel`` computes features at those grains
and defers the expanding join until the end. The cells then stream from that join directly to their
consumer without a shuffle, sort or window operation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import (
    BLOCK,
    CATEGORY,
    CELL,
    CITY,
    ITEM,
    PAIR,
    PAIR_ID,
    SHOP,
    SPLIT,
    SUB_TYPE,
    TARGET,
    TYPE,
    quoted,
)
from tillgrid.concurrency import map_concurrently
from tillgrid.errors import InputError
from tillgrid.features.history import UNITS_BY_SHOP, SalesHistory, collect_map
from tillgrid.features.presence import PresenceMasks
from tillgrid.functions.numbers import clip, null_to_zero
from tillgrid.functions.windows import lag_by_months
from tillgrid.operators.joins import Lookup
from tillgrid.operators.partitioning import (
    repartition_by_keys,
    storage_sort_columns,
    estimate_partition_count,
)
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint, checkpoint_bucketed, materialize

ITEM_ATTRIBUTES = (CATEGORY, TYPE, SUB_TYPE)
SHOP_ATTRIBUTES = (CITY,)

# Lags to select from a monthly table, as output name -> (source column, lag in months).
LagSelections = Mapping[str, tuple[str, int]]

_KEY = "_key"
_TEST_PAIRS = "_test_pairs"
_TEST_SHOP = "_test_shop"


def net_units() -> Column:
    """Return a cell's units before clipping, or 0 if nothing was sold."""
    return null_to_zero(F.col(UNITS_BY_SHOP)[F.col(SHOP)])


@dataclass(frozen=True)
class Panel:
    """An immutable panel definition. Call ``cells()`` to build its DataFrame.

    Attributes:
        timeline: The months that the panel covers.
        items: One row per active item and month, with item-level values.
        shops: One row per active shop and month, with shop-level values. If any values vary by
            item group, it also includes the grouping attributes and has one row per group.
        columns: The ordered output columns, as expressions over the two tables.
        stored: Previously materialized cells. If set, new columns are joined onto them.
        carried: The passthrough columns from the test pairs.
        ordered: The most recent item table checkpointed in output sort order.
    """

    timeline: Timeline
    items: DataFrame
    shops: DataFrame
    columns: Mapping[str, Column]
    stored: DataFrame | None = None
    carried: Collection[str] = ()
    ordered: DataFrame | None = None

    @classmethod
    def of(
        cls,
        history: SalesHistory,
        test_pairs: DataFrame | None = None,
        timeline: Timeline = DEFAULT_TIMELINE,
    ) -> Panel:
        """Build a panel from the cross product of active shops and items in each historical month.

        If the history includes units, cells get a zero-filled, clipped target. ``test_pairs``
        become the cells of the forecast month, with a null target. Duplicate pairs, which can
        result from merging shops, produce one cell per row. Other test pair columns, such as
        ``pair_id``, are passed through and are null in historical months.
        """
        unit_cols = (
            [UNITS_BY_SHOP] if UNITS_BY_SHOP in history.item_months.columns else []
        )
        items = history.item_months.filter(timeline.in_history()).select(
            ITEM, BLOCK, *unit_cols
        )
        shops = history.shop_months.filter(timeline.in_history()).select(SHOP, BLOCK)
        columns = _passthrough_columns(CELL)
        if unit_cols:
            columns[TARGET] = F.when(timeline.in_history(), clip(net_units()))
        passthrough = {}
        if test_pairs is not None:
            extra_cols = test_pairs.drop(*PAIR).columns
            _check_column_conflicts(extra_cols, columns)
            aliases = {
                name: f"_carried_{index}" for index, name in enumerate(extra_cols)
            }
            aliased_cols = [
                F.col(quoted(name)).alias(aliases[name]) for name in aliases
            ]
            test_cells = test_pairs.withColumn(BLOCK, F.lit(timeline.test_block))
            # As with the units map, an item's test pair list is bounded by the number of shops.
            pairs = F.collect_list(
                F.struct(F.col(SHOP).alias(_TEST_SHOP), *aliased_cols)
            )
            test_items = test_cells.groupBy(ITEM, BLOCK).agg(pairs.alias(_TEST_PAIRS))
            items = items.unionByName(test_items, allowMissingColumns=True)
            shops = shops.unionByName(test_cells.select(SHOP, BLOCK).distinct())
            passthrough = {name: F.col(aliases[name]) for name in aliases}
        panel = cls(
            timeline,
            repartition_by_keys(items, ITEM),
            shops,
            columns | passthrough,
            carried=tuple(passthrough),
        )
        return panel._with_presence()

    @classmethod
    def from_cells(
        cls, cells: DataFrame, timeline: Timeline = DEFAULT_TIMELINE
    ) -> Panel:
        """Restore a panel from a complete snapshot of its ``cells()``."""
        item_keys = [
            name for name in (ITEM, BLOCK, *ITEM_ATTRIBUTES) if name in cells.columns
        ]
        shop_keys = [
            name for name in (SHOP, BLOCK, *SHOP_ATTRIBUTES) if name in cells.columns
        ]
        sales_entries = F.collect_list(
            F.when(F.col(TARGET) > 0, F.struct(SHOP, TARGET))
        )
        units = F.when(timeline.in_history(), F.map_from_entries(sales_entries))
        items = repartition_by_keys(
            cells.groupBy(*item_keys).agg(units.alias(UNITS_BY_SHOP)), ITEM
        )
        shops = cells.select(*shop_keys).distinct()
        columns = _passthrough_columns(cells.columns)
        return cls(timeline, items, shops, columns, stored=cells)._with_presence()

    @property
    def presence(self) -> PresenceMasks:
        return PresenceMasks(self.timeline.months)

    def shop_months(self) -> DataFrame:
        """Return ``shops`` deduplicated to one row per shop and month, with only output columns."""
        shops = self.shops.drop(*self._kind_keys())
        projected = shops.select(
            *[name for name in shops.columns if name in self.columns]
        )
        return projected.distinct() if self._kind_keys() else projected

    def with_columns(self, columns: Mapping[str, Column]) -> Panel:
        """Add output columns, replacing any with the same name."""
        _check_column_conflicts(self.carried, columns)
        return replace(self, columns={**self.columns, **columns})

    def with_item_attributes(self, attributes: DataFrame) -> Panel:
        """Add columns from a table with one row per item. Unmatched items get nulls."""
        return self.with_item_values(attributes).with_columns(
            _passthrough_columns(attributes.columns)
        )

    def with_shop_attributes(self, attributes: DataFrame) -> Panel:
        """Add columns from a table with one row per shop. Unmatched shops get nulls."""
        panel = replace(self, shops=self.shops.join(attributes, SHOP, "left"))
        return panel.with_columns(_passthrough_columns(attributes.columns))

    def with_item_values(self, df: DataFrame) -> Panel:
        """Join a table with one row per item for use in column expressions."""
        return replace(self, items=_join_by_item(self.items, df))

    def with_item_history(self, df: DataFrame, selections: LagSelections) -> Panel:
        """Join lags from a table with one row per item and month for use in column expressions."""
        items = _join_by_item(self.items, self._series(df, ITEM, selections))
        return replace(self, items=_select_lags(items, selections))

    def with_own_history(self, value: Column, lag_months: Mapping[str, int]) -> Panel:
        """Compute monthly lags of an expression over ``items`` for use in column expressions."""
        lag_cols = {
            name: lag_by_months("_value", lag, [ITEM]) if lag else F.col("_value")
            for name, lag in lag_months.items()
        }
        items = repartition_by_keys(self.items, ITEM).withColumn("_value", value)
        return replace(self, items=items.withColumns(lag_cols).drop("_value"))

    def with_shop_history(self, df: DataFrame, selections: LagSelections) -> Panel:
        """Like ``with_item_history``, for a table with one row per shop and month."""
        shops = self.shops.join(self._series(df, SHOP, selections), SHOP, "left")
        return replace(self, shops=_select_lags(shops, selections))

    def with_group_values(self, df: DataFrame, keys: Sequence[str]) -> Panel:
        """Join a table with one row per month and ``keys`` for use in column expressions."""
        join_keys = [key for key in keys if key in self.shops.columns]
        values = _with_join_key(df, join_keys).drop(BLOCK, *join_keys)
        return replace(
            self,
            shops=_with_join_key(self.shops, join_keys).join(values, _KEY).drop(_KEY),
        )

    def for_blocks(self, blocks: Collection[int]) -> Panel:
        """Filter the panel to ``blocks``. The presence masks still cover the other months."""
        in_blocks = F.col(BLOCK).isin(*blocks)
        return replace(
            self, items=self.items.filter(in_blocks), shops=self.shops.filter(in_blocks)
        )

    def launches(self) -> Panel:
        """Filter the panel to each item's first month."""
        return replace(
            self, items=self.items.filter(self.presence.since_item_launch() == 0)
        )

    def for_items(self, df: DataFrame) -> Panel:
        """Filter the panel to the items present in ``df``."""
        items = _join_by_item(self.items, df.select(ITEM).distinct(), "semi")
        return replace(self, items=items)

    def checkpointed(self) -> Panel:
        """Eagerly checkpoint the item and shop tables to avoid recomputing them on reuse."""
        tables = [self._ordered_items(), self.shops]
        items, shops = map_concurrently(self.items.sparkSession, checkpoint, tables)
        return replace(
            self, items=items, shops=shops, ordered=items if self._kind_keys() else None
        )

    def checkpointed_by_item(self) -> Panel:
        """Like ``checkpointed``, but bucket by item so later per-item steps avoid a shuffle."""
        tasks = [
            lambda: checkpoint_bucketed(self.items, ITEM),
            lambda: checkpoint(self.shops),
        ]
        items, shops = map_concurrently(
            self.items.sparkSession, lambda task: task(), tasks
        )
        return replace(self, items=items, shops=shops)

    def continued_from(self, cells: DataFrame) -> Panel:
        """Resume from ``cells``, a snapshot of this panel that may include additional features.

        The item and shop tables keep only their keys and presence masks. That is enough for trend
        and recency features, which then shuffle only their own values, not those in ``cells``.
        """
        items = self.items.drop(UNITS_BY_SHOP, _TEST_PAIRS, *ITEM_ATTRIBUTES)
        items = repartition_by_keys(items, ITEM).distinct()
        shops = self.shops.drop(*SHOP_ATTRIBUTES).distinct()
        columns = _passthrough_columns(cells.columns)
        return replace(self, items=items, shops=shops, columns=columns, stored=cells)

    def for_export(self) -> Panel:
        """Materialize the months after the warm-up so that each split reads only its own data.

        Each task gets a bounded range of months and item groups. Its cells have few distinct group
        values, which speeds up lookups and writes and reduces the output size.
        """
        export_items = self.items.filter(self.timeline.after_warm_up())
        export_items = export_items.withColumn(SPLIT, self.timeline.split_name())
        tasks = [
            lambda: materialize(export_items, "items", SPLIT),
            lambda: checkpoint(self.shops),
        ]
        items, shops = map_concurrently(
            export_items.sparkSession, lambda task: task(), tasks
        )
        shops = shops.filter(self.timeline.after_warm_up())
        panel = replace(self, items=items.drop(SPLIT), shops=shops)
        if self.stored is not None:
            return panel
        sort_cols = [*storage_sort_columns(items.columns), ITEM]
        return replace(
            panel, items=panel.items.repartitionByRange(panel.buckets(), *sort_cols)
        )

    def buckets(self) -> int:
        """Estimate how many buckets a snapshot needs for each to be sorted in memory on write.

        This counts the item and shop tables, so call ``checkpointed`` first. Feature steps don't
        change the bucket count, so a stored panel's cells stay in the same buckets.
        """
        spark = self.items.sparkSession
        tables = [self.items, self.shop_months()]
        item_counts, shop_counts = map_concurrently(spark, _count_rows_by_month, tables)
        return estimate_partition_count(
            spark,
            sum(
                item_counts[block] * shop_counts.get(block, 0) for block in item_counts
            ),
        )

    def by_item_month(self, num_buckets: int) -> Panel:
        """Return the panel partitioned by item and month to match snapshot bucketing."""
        if self.stored is not None:
            return self
        return replace(self, items=self.items.repartition(num_buckets, ITEM, BLOCK))

    def cells(self) -> DataFrame:
        """Return one row per cell. Block filters are pushed down below the expanding join."""
        cells = self._multiply_out() if self.stored is None else self._extend_stored()
        names = sorted(self.columns, key=lambda name: name == PAIR_ID)
        return cells.select(*[self.columns[name].alias(name) for name in names])

    def _multiply_out(self) -> DataFrame:
        """Join each item-month to all active shops, or to its test shops in the forecast month.

        Items in the same month and group share their shop-side values. They are emitted together,
        each with the same shop order, so stored columns are mostly runs and repeated values.
        """
        items = self._ordered_items()
        shops = self.shops
        join_keys = self._kind_keys()
        if join_keys:
            shops = repartition_by_keys(shops, BLOCK).sortWithinPartitions(SHOP)
        if _TEST_PAIRS in items.columns:
            items = items.select("*", F.inline_outer(_TEST_PAIRS))
            shops = shops.withColumn(
                _TEST_SHOP, F.when(~self.timeline.in_history(), F.col(SHOP))
            )
            join_keys.append(_TEST_SHOP)
        return _join_shops(items, shops, join_keys)

    def _ordered_items(self) -> DataFrame:
        if self.items is self.ordered or not self._kind_keys():
            return self.items
        return self.items.sortWithinPartitions(
            *storage_sort_columns(self.items.columns)
        )

    def _extend_stored(self) -> DataFrame:
        existing_cols = [name for name in self.stored.columns if name not in CELL]
        items = self.items.drop(UNITS_BY_SHOP, *existing_cols)
        # Snapshots are bucketed by these keys, so only the item side is shuffled, with no sort.
        cells = self.stored.join(items.hint("shuffle_hash"), [ITEM, BLOCK])
        return _join_shops(cells, self.shops, [SHOP, *self._kind_keys()])

    def _kind_keys(self) -> list[str]:
        """Return the item attributes that are part of the grain of ``shops``."""
        return [
            name
            for name in self.shops.columns
            if name != BLOCK and name in self.items.columns
        ]

    def _with_presence(self) -> Panel:
        items = self.presence.mark(self.items, ITEM)
        shops = self.presence.mark(self.shops, SHOP)
        return replace(self, items=items, shops=shops)

    def _series(self, df: DataFrame, key: str, selections: LagSelections) -> DataFrame:
        """Collect each key's monthly values into a map so they can be joined on the key alone."""
        values = F.struct(*dict.fromkeys(column for column, _ in selections.values()))
        months = df.filter(F.col(BLOCK).between(0, self.timeline.test_block))
        return months.groupBy(key).agg(collect_map(BLOCK, values).alias("_series"))


def _count_rows_by_month(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy(BLOCK).count().collect())


def _with_join_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the block and ``keys`` into a struct to use as a null-safe join key."""
    return df.withColumn(_KEY, F.struct(BLOCK, *keys))


def _join_shops(df: DataFrame, shops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``shops``, with the block as a separate key so its filters push down to both sides."""
    duplicate_cols = [name for name in df.columns if name != BLOCK]
    shop_lookup = Lookup.keep(_with_join_key(shops, keys).drop(*duplicate_cols))
    # Spark eliminates a sort that only feeds a join. The explode prevents that optimization.
    keyed_df = df.withColumn(_KEY, F.explode(F.array(F.struct(BLOCK, *keys))))
    return shop_lookup.join_to(keyed_df, [BLOCK, _KEY], "inner", row_id=[ITEM])


def _join_by_item(items: DataFrame, df: DataFrame, how: str = "left") -> DataFrame:
    """Sort-merge join on item. Both sides grow with the catalog, so neither is broadcast."""
    return repartition_by_keys(items, ITEM).join(df.hint("merge"), ITEM, how)


def _select_lags(df: DataFrame, selections: LagSelections) -> DataFrame:
    series, block = F.col("_series"), F.col(BLOCK)
    lag_cols = {
        name: series[block - lag][column] for name, (column, lag) in selections.items()
    }
    return df.withColumns(lag_cols).drop("_series")


def _passthrough_columns(names: Sequence[str]) -> dict[str, Column]:
    return {name: F.col(quoted(name)) for name in names}


def _check_column_conflicts(
    passthrough: Collection[str], computed: Collection[str]
) -> None:
    if conflicts := sorted(set(passthrough) & set(computed)):
        raise InputError(
            f"the test pairs bring columns that the panel computes itself: {conflicts}"
        )
