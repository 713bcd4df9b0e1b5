"""Bitmasks that track the earlier months in which a shop-item pair had a panel cell.

A month's cells are the cross product of its shops and items, so a pair had a cell exactly when both
its shop and its item were active. Each has a bitmask of its past activity, where bit 0 is the
previous month, and the pair's mask is the bitwise AND of the two. This avoids lookups across cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, ITEM, SHOP
from tillgrid.functions.numbers import sum_columns

# Masks are split into 64-bit words, leaving the sign bit unset.
MONTHS_PER_WORD = 63


@dataclass(frozen=True)
class PresenceMasks:
    """Builds and queries presence bitmasks with a lookback of ``months`` months."""

    months: int

    def mark(self, df: DataFrame, key: str) -> DataFrame:
        """Add mask columns to a table with one row per active shop-month or item-month."""
        # Build one mask per key relative to the forecast month, then shift it to each row's month.
        age = f"({self.months} - {BLOCK})"
        word_size = MONTHS_PER_WORD
        base_words = [
            f"bit_or(if({age} div {word_size} = {word}, shiftleft(1L, {age} % {word_size}), 0)) "
            f"OVER (PARTITION BY {key})"
            for word in range(self.months // word_size + 1)
        ]
        first_word = f"int(({age} + 1) div {word_size})"
        shift = f"({age} + 1) % {word_size}"
        shifted_words = [
            f"(shiftright(nvl(get(_all, {first_word} + {word}), 0), {shift}) "
            f"| shiftleft(nvl(get(_all, {first_word} + {word + 1}), 0), {word_size} - {shift})) "
            f"& {(1 << word_size) - 1} AS {_mask_column_name(key, word)}"
            for word in self._words()
        ]
        base_mask_df = df.selectExpr("*", f"array({', '.join(base_words)}) AS _all")
        return base_mask_df.selectExpr("* EXCEPT (_all)", *shifted_words)

    def had_cell(self, months_ago: int) -> Column:
        """Return whether the pair had a cell with a target at the given lag (0 is this month)."""
        if months_ago == 0:
            return F.col(BLOCK) < self.months
        if months_ago > self.months:
            return F.lit(False)
        word, bit = divmod(months_ago - 1, MONTHS_PER_WORD)
        return F.expr(
            f"{_mask_column_name(ITEM, word)} & {_mask_column_name(SHOP, word)} & {1 << bit} != 0"
        )

    def earlier_cells(self) -> Column:
        """Count the pair's cells in earlier months."""
        return sum_columns(F.bit_count(_pair_mask(word)) for word in self._words())

    def since_last_cell(self) -> Column:
        """Return the months since the pair's previous cell, or null for its first cell."""
        return F.coalesce(
            *[_months_since_latest(_pair_mask(word), word) for word in self._words()]
        )

    def since_first_cell(self) -> Column:
        """Return the months since the pair's first cell (0 for that cell)."""
        ages = [
            _months_since_earliest(_pair_mask(word), word) for word in self._words()
        ]
        return F.greatest(*ages, F.lit(0))

    def since_item_launch(self) -> Column:
        """Return the months since the item's first cell in any shop (0 in that month)."""
        ages = [
            _months_since_earliest(F.col(_mask_column_name(ITEM, word)), word)
            for word in self._words()
        ]
        return F.greatest(*ages, F.lit(0))

    def _words(self) -> range:
        return range((self.months - 1) // MONTHS_PER_WORD + 1)


def _mask_column_name(key: str, word: int) -> str:
    return f"_{key}_past_{word}"


def _pair_mask(word: int) -> Column:
    return F.col(_mask_column_name(ITEM, word)).bitwiseAND(
        F.col(_mask_column_name(SHOP, word))
    )


def _months_since_latest(mask: Column, word: int) -> Column:
    """Return the lag in months represented by the lowest set bit."""
    return F.when(
        mask != 0, F.bit_count(mask.bitwiseXOR(mask - 1)) + word * MONTHS_PER_WORD
    )


def _months_since_earliest(mask: Column, word: int) -> Column:
    """Return the lag in months represented by the highest set bit."""
    return F.when(mask != 0, F.octet_length(F.bin(mask)) + word * MONTHS_PER_WORD)
