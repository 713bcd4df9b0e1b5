"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

1. Each source gets a token target: its weighted share of the budget, capped at a maximum number of
   passes (epochs) over the source.
2. Each block in the budget is one apportionment seat. Seats are allocated to sources by highest
   quotient (target divided by 1, 3, 5, ...) and fill the shards in that order. Every prefix of this
   order is proportional, so each shard gets integer quotas that follow the weights, and rounding
   error doesn't accumulate across shards.
3. Each source's documents are concatenated in a seeded order and split into blocks. Its seats
   consume blocks from a seeded starting block and wrap around at the end, so nothing repeats until
   the whole source has been used.

Each source therefore contributes one contiguous token range, whose bounds determine how many times
each document is sampled. Text doesn't need to be shuffled, and blocks are listed only on request.

Tokens are words in this module. All steps use built-in Spark expressions, and neither the sources
nor the documents of a single source are ever collected on one node.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.concurrency import map_concurrently
from tillgrid.errors import InvalidRunError
from tillgrid.functions.numbers import net_sum, null_to_zero
from tillgrid.llm import corpus
from tillgrid.llm.apportionment import seat_priority_order, explode_seats, sainte_lague
from tillgrid.llm.expressions import strip_whitespace, split_words
from tillgrid.operators.joins import Lookup
from tillgrid.operators.ordering import with_row_number, with_running_totals
from tillgrid.workspace import checkpoint, materialize

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
WeightFn = Callable[[Column, Column], Column]


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    return lambda source, rank: F.coalesce(
        *[F.when(source == name, weight) for name, weight in weights.items()],
        F.lit(default),
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to the sources in sorted order."""
    return lambda source, rank: F.get(
        F.lit(list(weights)), (rank % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a corpus mix.

    ``budget`` is a multiple of the corpus size, and each source is read at most ``max_passes``
    times. Blocks have ``block_tokens`` tokens, or fewer if needed to reach ``min_blocks`` blocks.
    """

    weigh: WeightFn
    budget: float = 1.0
    max_passes: int = 1
    shards: int = 1
    block_tokens: int = 256
    min_blocks: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (self.max_passes, self.shards, self.block_tokens, self.min_blocks)
        if self.budget < 0 or min(counts) < 1:
            raise InvalidRunError(
                "a mix needs a budget of 0 or more, and counts of 1 or more"
            )


class CorpusMix:
    """A deterministic weighted mix of ``docs``, which must include a ``source`` column.

    Null is treated as a separate source. Null or empty texts (size 0) and sources without a
    positive weight are never sampled. Rows with the same id, text and source get adjacent offsets
    and share the tokens sampled from them. Ties go to the source that sorts first, other columns
    are ignored, and empty input produces an empty mix. If the sources can't fill the budget, the
    mix is smaller.
    """

    def __init__(self, docs: DataFrame, settings: MixSettings) -> None:
        self._docs, self._settings = docs, settings
        size = F.size(split_words(corpus.text())).cast("bigint")
        rows = docs.select(corpus.doc_key(), _source_key(), size.alias("size"))
        sizes = materialize(
            rows.groupBy(*rows.columns).agg(F.count("*").alias("rows")), "sizes"
        )
        steps = [
            lambda: checkpoint(_compute_source_targets(sizes, settings)),
            lambda: self._lay_out(sizes),
        ]
        targets, doc_offsets = map_concurrently(
            docs.sparkSession, lambda step: step(), steps
        )

        n_tokens = round(targets.agg(net_sum("target")).first()[0], 3)
        self.block_tokens = int(
            min(max(n_tokens // settings.min_blocks, 1), settings.block_tokens)
        )
        self._quotas = checkpoint(
            self._apportion(targets, round(n_tokens / self.block_tokens))
        )
        self._sources = Lookup.keep(self._with_stretches(targets))
        self._stream = self._sources.join_to(
            doc_offsets, ["source_key"], row_id=["doc"]
        )

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated to each ``shard`` from each ``source``."""
        return self._named_quotas().select("shard", _source_name(), "blocks")

    def slices(self) -> DataFrame:
        """Return the document slices (``start``, ``tokens``) in each ``shard`` and ``block``."""
        block_size = self.block_tokens
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self._settings.max_passes)))
        epoch_rows = self._rows().withColumn("lap", epochs)
        doc_start = (
            F.col("offset") + F.col("lap") * F.col("source_size") - F.col("origin")
        )
        lower = F.greatest(doc_start, F.lit(0))
        upper = F.least(doc_start + F.col("size"), F.col("end") - F.col("origin"))
        seats = F.explode(
            F.sequence(
                _integer_divide(lower, block_size) + 1,
                _integer_divide(upper - 1, block_size) + 1,
            )
        )
        doc_slices = epoch_rows.filter(lower < upper).withColumn("seat", seats)

        start = F.greatest(lower, (F.col("seat") - 1) * block_size)
        n_tokens = (F.least(upper, F.col("seat") * block_size) - start).alias("tokens")
        return doc_slices.join(self._blocks(), ["rank", "seat"]).select(
            "shard",
            "block",
            _source_name(),
            "doc.doc_id",
            (start - doc_start).alias("start"),
            n_tokens,
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, source size and target, and tokens ``taken``."""
        size = F.col("size")
        source_size = F.col("source_size")

        def tokens_before(bound: Column) -> Column:
            in_last_epoch = F.greatest(bound % source_size - F.col("offset"), F.lit(0))
            return _integer_divide(bound, source_size) * size + F.least(
                in_last_epoch, size
            )

        n_sampled = F.when(
            size > 0, tokens_before(F.col("end")) - tokens_before(F.col("origin"))
        )
        return self._rows().select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            null_to_zero(n_sampled).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return each input row, untruncated, once for every time its middle token is sampled.

        Duplicate rows use the midpoint of their combined token range. Text is shuffled only if
        there are too many sources to broadcast.
        """
        midpoint = F.col("offset") + _integer_divide(F.col("size") * F.col("rows"), 2)
        source_size = F.nullifzero("source_size")
        sort_key = self._place()
        cutoffs = self._stream.groupBy("source_key").agg(
            F.max(_integer_divide(F.col("end"), source_size)).alias("laps"),
            F.max(F.when(midpoint < F.col("origin"), sort_key)).alias("before_origin"),
            F.max(F.when(midpoint < F.col("end") % source_size, sort_key)).alias(
                "before_end"
            ),
        )

        def within_cutoff(cutoff_col: str) -> Column:
            return F.when(sort_key <= F.col(cutoff_col), 1).otherwise(0)

        non_blank_docs = self._docs.filter(strip_whitespace(corpus.text()) != "")
        rows = non_blank_docs.select(
            corpus.doc_key(), _source_key(), F.struct("*").alias("row")
        )
        rows = Lookup.keep(cutoffs).join_to(
            rows, ["source_key"], "inner", row_id=["doc"]
        )
        n_copies = (
            F.col("laps") + within_cutoff("before_end") - within_cutoff("before_origin")
        )
        return rows.select(F.inline(F.array_repeat("row", n_copies.cast("int"))))

    def _apportion(self, targets: DataFrame, n_blocks: int) -> DataFrame:
        """Compute the ``blocks`` and cumulative ``seats`` per ``shard`` and source ``rank``."""
        block_size = self.block_tokens
        n_shards = self._settings.shards
        max_blocks = _integer_divide(self._supply() + block_size - 1, block_size).alias(
            "most"
        )
        sources = targets.select("rank", F.col("target").alias("votes"), max_blocks)
        allocated = sainte_lague(
            sources,
            [-(-n_blocks * (shard + 1) // n_shards) for shard in range(n_shards)],
        )
        prev_seats = F.lag("seats", 1, 0).over(
            Window.partitionBy("rank").orderBy("house")
        )
        quotas = allocated.withColumn("blocks", F.col("seats") - prev_seats).filter(
            F.col("blocks") > 0
        )
        return quotas.withColumnRenamed("house", "shard")

    def _with_stretches(self, targets: DataFrame) -> DataFrame:
        """Add each source's sampled token range, ``origin`` to ``end``, counted across epochs."""
        block_size = self.block_tokens
        source_hash = F.xxhash64(F.lit(self._settings.seed), "source_key")
        origin = (
            _integer_divide(
                F.pmod(source_hash, F.greatest("source_size", F.lit(1))), block_size
            )
            * block_size
        )
        end = origin + F.least(null_to_zero("blocks") * block_size, self._supply())
        block_counts = self._quotas.groupBy("rank").agg(F.sum("blocks").alias("blocks"))
        sources = targets.join(block_counts, "rank", "left")
        return sources.select(
            *targets.columns, origin.alias("origin"), end.alias("end")
        )

    def _lay_out(self, sizes: DataFrame) -> DataFrame:
        """Add the token ``offset`` at which each document's ``rows`` start within their source."""
        spans = sizes.withColumn("span", F.col("size") * F.col("rows"))
        running_totals = with_running_totals(
            spans, self._place(), ["span"], ["source_key"]
        )
        offset = F.col("span_through") - F.col("span")
        return running_totals.select(*sizes.columns, offset.alias("offset"))

    def _rows(self) -> DataFrame:
        """Return one row per input row, with its own ``offset`` and the source-level columns."""
        copies = self._stream.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
        )
        return copies.withColumn(
            "offset", F.col("offset") + F.col("copy") * F.col("size")
        )

    def _blocks(self) -> DataFrame:
        """Return one row per ``block``, with its ``shard``, source ``rank`` and ``seat``."""
        last_seat = F.col("seats")
        seats = explode_seats(
            self._named_quotas(), last_seat - F.col("blocks") + 1, last_seat
        )
        seats = seats.select(
            "shard", "rank", "seat", seat_priority_order("target").alias("order")
        )
        return with_row_number(seats, ["order"], "block", first=0).drop("order")

    def _named_quotas(self) -> DataFrame:
        return self._sources.join_to(self._quotas, ["rank"], row_id=["shard"])

    def _place(self) -> Column:
        """Return the seeded sort key that orders documents within a source."""
        return F.struct(
            F.xxhash64(F.lit(self._settings.seed), "doc").alias("draw"), "doc"
        )

    def _supply(self) -> Column:
        return F.col("source_size") * self._settings.max_passes


def _compute_source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``source_key``, ``rank``, ``source_size`` and the token ``target`` for each source.

    Uses water-filling: repeatedly redistributing the excess of capped sources converges to a single
    rate of tokens per unit of weight. With sources sorted by when they reach their cap, that rate
    is the maximum ratio of the budget left by preceding sources to the total weight of the current
    and following sources.
    """
    size = F.sum(F.col("size") * F.col("rows")).alias("source_size")
    sources = with_row_number(
        sizes.groupBy("source_key").agg(size), ["source_key"], "rank", first=0
    )
    # Decimal sums are order-independent, so reruns produce identical results.
    weight = F.greatest(settings.weigh(_source_name(), F.col("rank")), F.lit(0))
    sources = sources.withColumn("weight", weight.cast("decimal(24,12)"))
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * settings.max_passes
    ).otherwise(0)
    sources = sources.withColumn("cap", cap)

    cap_order = F.struct(F.try_divide(F.col("cap").cast("double"), "weight"), "rank")
    totals = checkpoint(
        with_running_totals(sources, cap_order, ["source_size", "cap", "weight"])
    )
    remaining_budget = (
        F.col("source_size_total") * settings.budget
        - F.col("cap_through")
        + F.col("cap")
    )
    remaining_weight = F.col("weight_total") - F.col("weight_through") + F.col("weight")
    rate = totals.agg(
        null_to_zero(
            F.max(F.try_divide(remaining_budget.cast("double"), remaining_weight))
        )
    ).first()[0]
    target = F.least(F.col("weight").cast("double") * rate, F.col("cap").cast("double"))
    return totals.select("source_key", "rank", "source_size", target.alias("target"))


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    source = F.col("source").cast("string")
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-")).alias("source_key")


def _source_name() -> Column:
    key = F.col("source_key")
    return F.when(key != "-", F.substr(key, F.lit(2))).alias("source")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
