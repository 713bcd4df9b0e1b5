"""Forecast first-month sales of new items and cluster their post-launch sales curves."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, CATEGORY, CELL, ITEM, NET_UNITS, SHOP, TARGET, TYPE
from tillgrid.concurrency import map_concurrently
from tillgrid.features.panel import Panel
from tillgrid.forecasting.ridge import PREDICTION
from tillgrid.functions.dates import month_of_year
from tillgrid.functions.names import words_of
from tillgrid.functions.numbers import clip, net_sum, null_to_zero
from tillgrid.operators.joins import join_lookup
from tillgrid.operators.totals import aggregate_sales
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint

# A categorical value seen in this many training cells has its effect shrunk by about half.
SMOOTHING_CELLS = 20
# The equivalent for words. Counted in items, since an item's cells are not independent samples.
SMOOTHING_ITEMS = 30

_MAX_VOCAB_SIZE = 2**31 - 1


def forecast_launches(
    panel: Panel,
    items: DataFrame,
    holdout_months: int = 6,
    items_for_half_effect: float = SMOOTHING_ITEMS,
) -> DataFrame:
    """Predict first-month cells for items launched in the last ``holdout_months`` of the history.

    New items have no sales history, so a ridge model learns shop, category, shop-by-item-type and
    seasonal effects from earlier launches. Words in the item name then explain part of the
    residual. Block 0 is excluded because its items were not new. ``panel`` must include category
    and type codes.
    """
    cells = (
        panel.launches()
        .cells()
        .filter(F.col(BLOCK).between(1, panel.timeline.valid_block))
    )
    launches = checkpoint(
        cells.select(*CELL, TARGET, _categorical_features().alias("traits"))
    )
    is_holdout = F.col(BLOCK) >= panel.timeline.months - holdout_months
    train_df = launches.filter(~is_holdout)
    if train_count := train_df.count():
        scored = _build_launch_pipeline(train_count).fit(train_df).transform(launches)
    else:
        scored = launches.withColumn(PREDICTION, F.lit(0.0))
    scored = checkpoint(scored.select(*CELL, TARGET, PREDICTION))

    residual = F.avg(F.when(~is_holdout, F.col(TARGET) - F.col(PREDICTION))).alias(
        "surprise"
    )
    item_residuals = scored.groupBy(ITEM).agg(residual).join(items, ITEM)
    effects = estimate_name_effects(item_residuals, items_for_half_effect)
    prediction = clip(F.col(PREDICTION) + null_to_zero("name_effect")).alias(PREDICTION)
    return (
        scored.filter(is_holdout)
        .join(effects, ITEM, "left")
        .select(*CELL, TARGET, prediction)
    )


def estimate_name_effects(items: DataFrame, items_for_half_effect: float) -> DataFrame:
    """Estimate ``name_effect``, the part of each item's residual explained by words in its name.

    The ``surprise`` column holds the residual, or null if unknown. A word's effect is the
    leave-one-out mean residual of the items containing it, smoothed by their count. The vocabulary
    stays distributed, so it can be any size. Correlated words would double-count the same signal,
    so the summed effects are scaled down by the slope of the known residuals regressed on them.
    """
    words = items.select(
        ITEM, "surprise", F.explode(words_of(F.col("item_name"))).alias("word")
    )
    words = checkpoint(words)
    residual = F.col("surprise")
    word_stats = words.groupBy("word").agg(
        net_sum(residual).alias("total"), F.count(residual).alias("n")
    )
    other_item_count = F.col("n") - residual.isNotNull().cast("int")
    effect = (F.col("total") - null_to_zero(residual)) / (
        other_item_count + items_for_half_effect
    )
    joined = join_lookup(words, checkpoint(word_stats), ["word"], row_id=[ITEM])
    effect_sums = checkpoint(
        joined.groupBy(ITEM, "surprise").agg(F.sum(effect).alias("sum"))
    )

    # Add 1 to the numerator and denominator to shrink the slope towards 1 when data is sparse.
    raw_slope = (net_sum(residual * F.col("sum")) + 1) / (
        net_sum(F.col("sum") ** 2) + 1
    )
    slope = (
        effect_sums.filter(residual.isNotNull())
        .agg(clip(raw_slope, (0.0, 1.0)))
        .first()[0]
    )
    return effect_sums.select(ITEM, (F.col("sum") * slope).alias("name_effect"))


def launch_curves(
    sales: DataFrame, num_months: int = 6, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each item's monthly share of units over its first ``num_months`` months.

    The columns are ``share_0``, ``share_1``, etc. Months with net returns count as 0. Excludes
    items that were present in block 0, launched too recently, or sold nothing in that period.
    """
    launch_block = F.min(BLOCK).over(Window.partitionBy(ITEM))
    launch_sales = (
        aggregate_sales(sales, [ITEM, BLOCK])
        .withColumns(
            {"launch": launch_block, "age": F.col(BLOCK).cast("bigint") - launch_block}
        )
        .filter(F.col("launch").between(1, timeline.months - num_months))
        .filter((F.col("age") < num_months) & (F.col(NET_UNITS) > 0))
    )

    def share_at_age(age: int) -> Column:
        units = net_sum(F.when(F.col("age") == age, F.col(NET_UNITS)))
        return (units / F.sum(NET_UNITS)).alias(f"share_{age}")

    return launch_sales.groupBy(ITEM).agg(*map(share_at_age, range(num_months)))


def with_curve_clusters(
    curves: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster the curves and add the ``cluster_id`` from the lowest-cost k-means run."""
    share_cols = [name for name in curves.columns if name != ITEM]
    points = checkpoint(
        VectorAssembler(inputCols=share_cols, outputCol="features").transform(curves)
    )
    # K-means needs at least two clusters, and a distinct point for each.
    num_clusters = points.select(*share_cols).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return curves.withColumn("cluster_id", F.lit(0))
    runs = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3)
        for seed in range(num_runs)
    ]
    models = map_concurrently(
        curves.sparkSession, lambda kmeans: kmeans.fit(points), runs
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(
        *curves.columns, F.col(PREDICTION).alias("cluster_id")
    )


def _categorical_features() -> Column:
    def format_token(prefix: str, *values: str | Column) -> Column:
        return F.format_string(prefix + ":%s" * len(values), *values)

    return F.array(
        format_token("shop", SHOP),
        format_token("category", CATEGORY),
        format_token("taste", SHOP, TYPE),
        format_token("season", month_of_year(F.col(BLOCK))),
    )


def _build_launch_pipeline(train_count: int) -> Pipeline:
    """Build a one-hot ridge pipeline. The shop and category counts bound the vocabulary size."""
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    regression = LinearRegression(
        labelCol=TARGET,
        regParam=SMOOTHING_CELLS / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
        tol=1e-4,
    )
    return Pipeline(stages=[vectorizer, regression])
