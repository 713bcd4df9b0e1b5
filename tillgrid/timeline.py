"""Month indexing and train/validation/test splits."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK


@dataclass(frozen=True)
class Timeline:
    """Defines month indices (blocks) and assigns them to dataset splits.

    Block 0 is January of ``first_year`` and the history has ``months`` blocks. The first
    ``warm_up`` blocks are used only to compute lag features, the last one is held out for
    validation, and the block after the history is the forecast month.
    """

    months: int = 34
    warm_up: int = 12
    first_year: int = 2022

    def __post_init__(self) -> None:
        if self.months < 1 or self.warm_up < 0:
            raise ValueError(
                f"months must be positive and warm_up not negative: {self}"
            )

    @property
    def valid_block(self) -> int:
        return self.months - 1

    @property
    def test_block(self) -> int:
        return self.months

    def days_of(self, block: int) -> list[date]:
        """Return the calendar dates in a block."""
        year_offset, month_index = divmod(block, 12)
        year = self.first_year + year_offset
        month = month_index + 1
        return [
            date(year, month, day + 1)
            for day in range(calendar.monthrange(year, month)[1])
        ]

    def in_history(self) -> Column:
        """Return a predicate for rows whose block is within the history."""
        return F.col(BLOCK).between(0, self.valid_block)

    def after_warm_up(self) -> Column:
        """Return a predicate for rows past the warm-up, where lag features are meaningful."""
        return F.col(BLOCK) >= self.warm_up

    def splits(self) -> dict[str, Column]:
        """Return the filter predicate for each split, keyed by split name."""
        block = F.col(BLOCK)
        return {
            "train": self.after_warm_up() & (block < self.valid_block),
            "valid": block == self.valid_block,
            "test": block == self.test_block,
        }

    def split_name(self) -> Column:
        """Return a column with each row's split name, or null during the warm-up period."""
        return F.coalesce(
            *[F.when(predicate, name) for name, predicate in self.splits().items()]
        )


DEFAULT_TIMELINE = Timeline()
