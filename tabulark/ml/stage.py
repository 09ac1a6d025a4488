"""Pipeline stages declared as dataclasses, which save and load their fields."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame

from tabulark.session import run_concurrently
from tabulark.sources.files import read_bytes, write_bytes

stage = dataclass(eq=False)


class _Persistent(MLWritable, MLReadable):
    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Fittable(_Persistent, Estimator):
    """Base class for stages that are fitted on a DataFrame."""


class Fitted(_Persistent, Model):
    """Base class for fitted or stateless stages that transform a DataFrame."""


class Features(NamedTuple):
    """A fitted preprocessing pipeline with its output DataFrame, numeric columns and labelled indicator columns."""

    model: PipelineModel
    rows: DataFrame
    numbers: Sequence[str]
    indicators: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The feature column names to train on."""
        return [*self.numbers, *self.indicators]

    @property
    def labels(self) -> list[str]:
        """The feature display names for reports, with category values unsanitised."""
        return [*self.numbers, *self.indicators.values()]

    def followed_by(self, *steps: Transformer) -> PipelineModel:
        return PipelineModel([*self.model.stages, *steps])


def fit_transform(
    stages: Sequence[Estimator | Transformer],
    df: DataFrame,
    fit_on: Column | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the stages on the rows matching ``fit_on`` (all rows by default) and transform every row.

    Unlike ``Pipeline.fit`` followed by ``transform``, this runs each expensive transformation only once.
    """
    models = []
    for step in stages:
        if isinstance(step, Estimator):
            step = step.fit(df if fit_on is None else df.filter(fit_on))
        models.append(step)
        df = step.transform(df)
    return PipelineModel(models), df


def fit_branches(
    branches: Sequence[Sequence[Estimator | Transformer]],
    df: DataFrame,
    fit_on: Column | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Run ``fit_transform`` concurrently on lists of stages that work on disjoint columns, and combine the results.

    Only the first branch's transformed DataFrame is reused, so put the most expensive branch first.
    """
    fitted = run_concurrently(
        df.sparkSession,
        [partial(fit_transform, stages, df, fit_on) for stages in branches],
    )
    (first_model, first_df), other_stages = fitted[0], [
        step for model, _ in fitted[1:] for step in model.stages
    ]
    return PipelineModel(first_model.stages + other_stages), PipelineModel(
        other_stages
    ).transform(first_df)


class _StageWriter(MLWriter):
    """Saves DataFrames as Parquet, nested stages in their own format, and all other fields as JSON."""

    def __init__(self, instance: _Persistent) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.instance)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "values": {},
            "tables": [],
            "stages": [],
        }
        for field in fields(self.instance):
            value = getattr(self.instance, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                metadata["tables"].append(field.name)
            elif isinstance(value, MLWritable):
                value.write().session(self.sparkSession).save(f"{path}/{field.name}")
                metadata["stages"].append(field.name)
            else:
                metadata["values"][field.name] = value
        write_bytes(
            self.sparkSession, f"{path}/metadata", json.dumps(metadata).encode()
        )


class _StageReader(MLReader):
    def __init__(self, kind: type) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _Persistent:
        spark = self.sparkSession
        metadata = json.loads(read_bytes(spark, f"{path}/metadata"))
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in metadata["tables"]
        }
        stages = {
            name: DefaultParamsReader.loadParamsInstance(f"{path}/{name}", spark)
            for name in metadata["stages"]
        }
        return self.kind(**metadata["values"], **tables, **stages)
