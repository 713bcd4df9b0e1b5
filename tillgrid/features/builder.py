"""Pipeline steps that build the feature table from the input tables."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame

from tillgrid.columns import CITY, SHOP
from tillgrid.concurrency import map_concurrently
from tillgrid.features.encodings import (
    STANDARD_ENCODINGS,
    MeanEncoding,
    add_mean_encodings,
)
from tillgrid.features.history import SalesHistory
from tillgrid.features.panel import Panel
from tillgrid.features.recency import add_recency
from tillgrid.features.trends import add_price_trend, add_revenue_trend
from tillgrid.operators.dimensions import item_codes, shop_codes
from tillgrid.operators.joins import Lookup
from tillgrid.sources.tables import Inputs
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline


class Step(IntEnum):
    """Steps of the feature job. The final step exports the result."""

    PANEL = 1
    MEAN_ENCODINGS = 2
    PRICE_TREND = 3
    REVENUE_TREND = 4
    RECENCY = 5
    EXPORT = 6


FEATURE_STEPS = (
    Step.MEAN_ENCODINGS,
    Step.PRICE_TREND,
    Step.REVENUE_TREND,
    Step.RECENCY,
)


@dataclass(frozen=True)
class FeatureOptions:
    """Configuration for the feature table.

    The defaults allow data leakage: features include same-month target means and prices, and
    trends are measured against all months. With ``leak_free``, features only use sales figures
    from earlier months.
    """

    timeline: Timeline = DEFAULT_TIMELINE
    encodings: Sequence[MeanEncoding] = STANDARD_ENCODINGS
    leak_free: bool = False


DEFAULT_OPTIONS = FeatureOptions()


class FeatureBuilder:
    """Builds the feature table step by step, reading the daily sales at most once."""

    def __init__(
        self,
        inputs: Inputs,
        options: FeatureOptions = DEFAULT_OPTIONS,
        summarize: Callable[[DataFrame], SalesHistory] = SalesHistory.summarize,
    ) -> None:
        """``summarize`` aggregates daily sales into a ``SalesHistory``, lazily on first use."""
        self.inputs = inputs
        self.options = options
        self.history = functools.cache(lambda: summarize(inputs.daily_sales))

    def panel(self) -> Panel:
        """Build the dense panel, including test pairs, and join shop and item codes (step 1)."""
        inputs = self.inputs
        tasks = [
            lambda: Panel.of(self.history(), inputs.test_pairs, self.options.timeline),
            lambda: Lookup.keep(shop_codes(inputs.shops).select(SHOP, CITY)).hinted(),
            lambda: item_codes(inputs.item_catalog, inputs.item_categories),
        ]
        panel, shop_attributes, item_attributes = map_concurrently(
            inputs.spark, lambda task: task(), tasks
        )
        return panel.with_shop_attributes(shop_attributes).with_item_attributes(
            item_attributes
        )

    def add(self, panel: Panel, *steps: Step) -> Panel:
        """Add the columns for the given feature steps, which are independent of each other."""
        for step in steps:
            panel = self._add_step(panel, step)
        return panel

    def build(self) -> Panel:
        """Build the panel with all features."""
        return self.add(self.panel(), *FEATURE_STEPS)

    def _add_step(self, panel: Panel, step: Step) -> Panel:
        leak_free = self.options.leak_free
        match step:
            case Step.MEAN_ENCODINGS:
                return add_mean_encodings(
                    panel, self.options.encodings, same_month=not leak_free
                )
            case Step.PRICE_TREND:
                return add_price_trend(panel, self.history(), past_only=leak_free)
            case Step.REVENUE_TREND:
                return add_revenue_trend(panel, self.history(), past_only=leak_free)
            case Step.RECENCY:
                return add_recency(panel)
        raise ValueError(f"step {step} adds no features")
