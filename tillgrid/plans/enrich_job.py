"""A minimal job that enriches daily sales with item and shop attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillgrid.operators.dimensions import DimensionLookups
from tillgrid.sources.tables import Inputs


def enrich_sales(inputs: Inputs) -> DataFrame:
    """Join names and categories onto the sales without dropping or duplicating rows."""
    dimensions = DimensionLookups(
        inputs.item_catalog, inputs.item_categories, inputs.shops
    )
    return dimensions.attach_to(inputs.daily_sales)
