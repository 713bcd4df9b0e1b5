"""Feature selection, hyperparameter search and feature importance for the demand model.

The search uses the monthly moments, which give unclipped errors without rescanning the data. Every
reported or ranked error is then computed on the cells, with clipping as in the published forecast.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.columns import BLOCK, SPLIT, TARGET
from tillgrid.forecasting.clipped_errors import (
    compute_clipped_rmse,
    compute_permutation_rmse,
)
from tillgrid.forecasting.model_inputs import (
    CONTEXT_FEATURES,
    INTERACTION_FEATURES,
    MODEL_ENCODINGS,
    MODEL_FEATURES,
)
from tillgrid.forecasting.ridge import DEFAULT_PENALTY, Moments, MonthlyMoments
from tillgrid.session import wide_rows
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline
from tillgrid.workspace import checkpoint

# Features that are selected as a group. Each group maps its features to their lag in months.
FEATURE_GROUPS = {
    **{
        encoding.name: encoding.outputs(same_month=False)
        for encoding in MODEL_ENCODINGS
    },
    "interactions": dict.fromkeys(INTERACTION_FEATURES, 1),
}

_CANDIDATE_SCHEMA = (
    "candidate_rank int, chosen boolean, feature_groups string, max_lag int, penalty double, "
    "validation_months int, mean_rmse double, worst_rmse double, features string"
)
_IMPORTANCE_SCHEMA = (
    "importance_rank int, feature_name string, weight double, validation_rmse double, "
    "rmse_increase_when_shuffled double, rmse_increase_when_left_out double"
)


@dataclass(frozen=True)
class _Fold:
    """An expanding-window fold: one validation month, with all earlier months for training."""

    train: Moments
    valid: Moments

    @classmethod
    def at(cls, moments: MonthlyMoments, block: int) -> _Fold:
        return cls(moments.over(range(block)), moments.over([block]))

    def rmse(self, features: Sequence[str], penalty: float) -> float:
        return self.valid.rmse(self.train.fit(features, penalty))


@dataclass(frozen=True)
class _Candidate:
    groups: tuple[str, ...]
    max_lag: int
    penalty: float

    def features(self) -> list[str]:
        lags = itertools.chain(
            *[FEATURE_GROUPS[group].items() for group in self.groups]
        )
        return [*CONTEXT_FEATURES, *[name for name, lag in lags if lag <= self.max_lag]]

    def errors(self, folds: Collection[_Fold]) -> list[float]:
        return [fold.rmse(self.features(), self.penalty) for fold in folds]


def compare_candidates(
    cells: DataFrame,
    max_lags: Sequence[int] = (1, 3, 12),
    penalties: Sequence[float] = (0.0001, 0.01, 1.0),
    validation_months: int = 3,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Rank combinations of feature groups, max lag and penalty by mean RMSE in the latest months.

    Each validation month is predicted by a model fitted on all earlier months. For each max lag and
    penalty, groups are added by greedy forward selection. The chosen row's features and penalty
    can be passed to the forecast.
    """
    moments = MonthlyMoments(cells.filter(timeline.in_history()), MODEL_FEATURES)
    folds = {
        block: _Fold.at(moments, block)
        for block in moments.blocks[1:][-validation_months:]
    }
    param_grid = itertools.product(max_lags, penalties) if folds else []
    candidates = [
        c
        for params in param_grid
        for c in _run_forward_selection(folds.values(), *params)
    ]
    models = {
        block: [
            fold.train.fit(candidate.features(), candidate.penalty)
            for candidate in candidates
        ]
        for block, fold in folds.items()
    }
    rmses = dict(
        zip(
            candidates,
            zip(*compute_clipped_rmse(cells, MODEL_FEATURES, models).values()),
        )
    )
    candidates.sort(
        key=lambda candidate: (fmean(rmses[candidate]), len(candidate.features()))
    )
    rows = [
        (
            rank,
            rank == 1,
            " ".join(candidate.groups),
            candidate.max_lag,
            candidate.penalty,
            len(folds),
            fmean(rmses[candidate]),
            max(rmses[candidate]),
            " ".join(candidate.features()),
        )
        for rank, candidate in enumerate(candidates, start=1)
    ]
    return cells.sparkSession.createDataFrame(rows, _CANDIDATE_SCHEMA)


def feature_importance(
    cells: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Rank features by permutation importance, measured as the increase in validation RMSE.

    Also report drop-column importance, which shows whether other features compensate after a refit.
    """
    moments = MonthlyMoments(cells.filter(timeline.in_history()), MODEL_FEATURES)
    block = timeline.valid_block
    if block not in moments.blocks:
        return cells.sparkSession.createDataFrame([], _IMPORTANCE_SCHEMA)
    train_moments = moments.over(range(block))
    valid_df = cells.filter(F.col(BLOCK) == block)
    model = train_moments.fit(MODEL_FEATURES, penalty)
    refits = [
        train_moments.fit([name for name in MODEL_FEATURES if name != feature], penalty)
        for feature in MODEL_FEATURES
    ]
    rmse, *refit_rmses = compute_clipped_rmse(
        valid_df, MODEL_FEATURES, {block: [model, *refits]}
    )[block]
    permuted_rmses = compute_permutation_rmse(valid_df, model)[block]
    ranking = sorted(zip(permuted_rmses, MODEL_FEATURES, refit_rmses), reverse=True)
    rows = [
        (
            rank,
            feature,
            model.weights[feature],
            rmse,
            permuted_rmse - rmse,
            refit_rmse - rmse,
        )
        for rank, (permuted_rmse, feature, refit_rmse) in enumerate(ranking, start=1)
    ]
    return cells.sparkSession.createDataFrame(rows, _IMPORTANCE_SCHEMA)


def screen_features(
    cells: DataFrame, features: Sequence[str], by: str = SPLIT
) -> DataFrame:
    """Compute each feature's mean, fraction of zeros and correlation with the target, per group.

    The correlation is null where the feature or the target is constant.
    """

    def build_stats(feature: str) -> Column:
        both_vary = (F.min(feature) < F.max(feature)) & (F.min(TARGET) < F.max(TARGET))
        std_product = F.sqrt(F.var_pop(feature) * F.var_pop(TARGET))
        return F.struct(
            F.lit(feature).alias("feature_name"),
            (F.sum(feature) / F.count("*")).alias("mean_value"),
            (F.count_if(F.col(feature) == 0) / F.count("*")).alias("zero_share"),
            F.when(
                both_vary, F.try_divide(F.covar_pop(feature, TARGET), std_product)
            ).alias("correlation"),
        )

    group_stats = cells.groupBy(by).agg(
        F.array(*map(build_stats, features)).alias("figures")
    )
    with wide_rows(cells.sparkSession):
        return checkpoint(group_stats.select(by, F.inline("figures")))


def _run_forward_selection(
    folds: Collection[_Fold], max_lag: int, penalty: float
) -> Iterator[_Candidate]:
    selected = ()
    while remaining := [group for group in FEATURE_GROUPS if group not in selected]:
        candidates = [
            _Candidate((*selected, group), max_lag, penalty) for group in remaining
        ]
        best = min(candidates, key=lambda candidate: fmean(candidate.errors(folds)))
        yield best
        selected = best.groups
