"""Apply named blocks of preprocessing stages to subsets of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabulark.ml.preprocess import MedianImputer, OneHotModel
from tabulark.ml.stage import Fitted, fit_branches, stage

REMAINDER_MODES = ("drop", "passthrough", "transform")

StageFactory = Callable[[Sequence[str]], Estimator | Transformer]


class FeatureBlock(NamedTuple):
    """A named group of columns and their preprocessing steps.

    Each column is copied to ``name__column``. Each step is a factory that builds a stage from the copies' names.
    """

    name: str
    columns: Sequence[str]
    steps: Sequence[StageFactory] = ()

    @property
    def copies(self) -> dict[str, str]:
        return {f"{self.name}__{column}": column for column in self.columns}


@stage
class Copies(Fitted):
    sources: Mapping[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {target: col(source) for target, source in self.sources.items()}
        )


@stage
class BlockOutputs(Fitted):
    """Selects the ``carry`` columns and the feature columns.

    ``labels`` maps each feature column, in output order, to a display name that preserves category values verbatim.
    """

    carry: Sequence[str]
    labels: Mapping[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.carry, *self.labels)


def fit_blocks(
    df: DataFrame,
    blocks: Sequence[FeatureBlock],
    remainder: str = "drop",
    remainder_steps: Sequence[StageFactory] = (MedianImputer,),
    carry: Sequence[str] = (),
    fit_on: Column | None = None,
) -> PipelineModel:
    """Fit the blocks as parallel branches and return a pipeline model ending in ``BlockOutputs``.

    The model can transform any DataFrame with the same columns. Depending on ``remainder``, columns not assigned to a
    block are dropped, passed through or transformed by ``remainder_steps``; if retained, they come last. Columns in
    ``carry``, such as IDs and labels, are always retained and are not treated as features.
    """
    if remainder not in REMAINDER_MODES:
        raise ValueError(
            f"remainder must be one of {REMAINDER_MODES}, not {remainder!r}"
        )
    assigned_cols = {*carry, *(column for block in blocks for column in block.columns)}
    remainder_cols = [column for column in df.columns if column not in assigned_cols]
    if remainder_cols and remainder != "drop":
        blocks = [
            *blocks,
            FeatureBlock(
                "remainder",
                remainder_cols,
                remainder_steps if remainder == "transform" else (),
            ),
        ]
    branches = [
        [Copies(block.copies), *[step(list(block.copies)) for step in block.steps]]
        for block in blocks
    ]
    stages = fit_branches(branches, df, fit_on)[0].stages if branches else []

    encoders = {
        name: step
        for step in stages
        if isinstance(step, OneHotModel)
        for name in step.vocabularies
    }
    feature_labels = {}
    for name in (name for block in blocks for name in block.copies):
        feature_labels |= (
            encoders[name].flags_of(name) if name in encoders else {name: name}
        )
    return PipelineModel([*stages, BlockOutputs(carry, feature_labels)])
