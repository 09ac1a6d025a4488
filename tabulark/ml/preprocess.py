"""Imputation, scaling, encoding and outlier detection. These stages work on named columns and change them in place."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    cbrt,
    coalesce,
    col,
    exp,
    lit,
    rint,
    stddev_pop,
    when,
)

from tabulark.functions.aggregates import bounded_mean, varies
from tabulark.functions.numeric import (
    all_of,
    cube,
    log_with_floor,
    indicator,
    encode_label,
)
from tabulark.ml.stage import Fittable, Fitted, stage
from tabulark.operators.ranking import exact_quantiles, mode_per_group
from tabulark.operators.reshape import melt

# Relative differences below this are treated as rounding error, such as that from averaging equal values.
_CONSTANT_TOLERANCE = 1e-12


@stage
class ColumnBlock(Fitted):
    """Copies columns to doubles named ``name__column``, so that a feature group can be preprocessed separately."""

    name: str
    columns: Sequence[str]

    @property
    def outputs(self) -> list[str]:
        return [f"{self.name}__{column}" for column in self.columns]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                new: col(old).cast("double")
                for new, old in zip(self.outputs, self.columns)
            }
        )


@stage
class AsText(Fitted):
    """Casts numeric categorical columns, such as years, to strings."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: col(name).cast("string") for name in self.columns})


@stage
class Logarithm(Fitted):
    columns: Sequence[str]
    floor: float = 1e-9

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: log_with_floor(col(name), self.floor) for name in self.columns}
        )

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: exp(name) for name in self.columns})


@stage
class Cube(Fitted):
    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: cube(col(name)) for name in self.columns})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: cbrt(name) for name in self.columns})


@stage
class Rounding(Fitted):
    """Rounds columns to remove floating-point noise caused by summation order, which could shift tree splits."""

    columns: Sequence[str]
    places: int = 6

    def _transform(self, df: DataFrame) -> DataFrame:
        scale = 10.0**self.places
        return df.withColumns(
            {name: rint(col(name) * scale) / scale for name in self.columns}
        )


@stage
class Fill(Fitted):
    """Fills nulls with a per-column value. A column that was entirely null at fit time keeps its nulls."""

    values: Mapping[str, object]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: coalesce(name, lit(value)) for name, value in self.values.items()}
        )


@stage
class MeanImputer(Fittable):
    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Fill:
        return Fill(
            df.agg(*[bounded_mean(name).alias(name) for name in self.columns])
            .first()
            .asDict()
        )


@stage
class MedianImputer(Fittable):
    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Fill:
        return Fill(
            {
                name: median
                for name, (median,) in _column_quantiles(
                    df, self.columns, [0.5]
                ).items()
            }
        )


@stage
class ModeImputer(Fittable):
    """Imputes nulls with the most frequent value, breaking ties by the smallest value."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Fill:
        return Fill(
            {name: mode_per_group(df, [], name).first()[0] for name in self.columns}
        )


@stage
class Rescale(Fitted):
    """Maps a value to ``(value - origin) / unit``, without clipping. A column with no values at fit time becomes 0.

    An optional third number is the rounding tolerance of a constant column: values within that distance of the origin
    become exactly 0.
    """

    origin_and_unit: Mapping[str, Sequence[float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        def rescale(
            value: Column, origin: float | None, unit: float, tolerance: float = 0.0
        ) -> Column:
            if origin is None:
                return lit(0.0)
            scaled = (value - origin) / unit
            return (
                when(F.abs(value - origin) <= tolerance, 0.0).otherwise(scaled)
                if tolerance
                else scaled
            )

        return df.withColumns(
            {
                name: rescale(col(name), *params)
                for name, params in self.origin_and_unit.items()
            }
        )


@stage
class StandardScaler(Fittable):
    """Scales to mean 0 and population standard deviation 1. A constant column is only shifted to 0."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Rescale:
        return _fit_scaler(df, self.columns, avg, stddev_pop)


@stage
class MinMaxScaler(Fittable):
    """Scales the fitted range to [0, 1]. A constant column is only shifted to 0."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Rescale:
        return _fit_scaler(
            df, self.columns, F.min, lambda value: F.max(value) - F.min(value)
        )


@stage
class OneHotModel(Fitted):
    """Adds each value's vocabulary index as ``column_slot``, and one 0/1 indicator column per category.

    An unseen category gets a null index and 0 in every indicator column.
    """

    vocabularies: Mapping[str, Sequence]

    @property
    def labels(self) -> dict[str, str]:
        """A mapping from each indicator column name to its unsanitised ``cat__column_value`` label."""
        return {name: label for name, label, _, _ in self._indicators()}

    def flags_of(self, column: str) -> dict[str, str]:
        """Map the indicator column names for ``column`` to their unsanitised ``column_value`` labels."""
        return {
            name: label.removeprefix("cat__")
            for name, label, source, _ in self._indicators()
            if source == column
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        index_cols = {
            f"{name}_slot": encode_label(col(name), values)
            for name, values in self.vocabularies.items()
        }
        indicator_cols = {
            name: indicator(col(f"{column}_slot") == index)
            for name, _, column, index in self._indicators()
        }
        return df.withColumns(index_cols).withColumns(indicator_cols)

    def _indicators(self) -> Iterator[tuple[str, str, str, int]]:
        """Yield the column name, label, source column and vocabulary index of each indicator.

        Column names are case-insensitive and have punctuation replaced, so colliding names get their index appended.
        """
        used_names = set()
        for column, values in self.vocabularies.items():
            for index, value in enumerate(values):
                label = f"cat__{column}_{value}"
                name = re.sub(r"\W", "_", label, flags=re.ASCII)
                while name.lower() in used_names:
                    name = f"{name}_{index}"
                used_names.add(name.lower())
                yield name, label, column, index


@stage
class OneHotEncoder(Fittable):
    """Learns each column's sorted distinct values. Raises ``ValueError`` if there are more than ``max_categories``."""

    columns: Sequence[str]
    max_categories: int = 10_000

    def _fit(self, df: DataFrame) -> OneHotModel:
        vocabularies = {}
        for name in self.columns:
            categories = (
                df.select(name)
                .na.drop()
                .distinct()
                .orderBy(name)
                .limit(self.max_categories + 1)
                .collect()
            )
            if len(categories) > self.max_categories:
                raise ValueError(
                    f"{name} has more than {self.max_categories} values, too many for one column each"
                )
            vocabularies[name] = [value for (value,) in categories]
        return OneHotModel(vocabularies)


@stage
class Fences(Fitted):
    """Adds ``is_kept``, which is true when every column lies within its inclusive bounds."""

    bounds: Mapping[str, Sequence[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        in_bounds = all_of(
            col(name).between(low, high) for name, (low, high) in self.bounds.items()
        )
        return df.withColumn("is_kept", coalesce(in_bounds, lit(False)))


@stage
class QuartileFences(Fittable):
    """Sets outlier bounds ``multiplier`` interquartile ranges beyond the exact quartiles."""

    columns: Sequence[str]
    multiplier: float = 1.5

    def _fit(self, df: DataFrame) -> Fences:
        quartiles = _column_quantiles(df, self.columns, [0.25, 0.75])
        margin = {
            name: self.multiplier * (q3 - q1) for name, (q1, q3) in quartiles.items()
        }
        return Fences(
            {
                name: (q1 - margin[name], q3 + margin[name])
                for name, (q1, q3) in quartiles.items()
            }
        )


def _column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    named_probabilities = {
        f"point_{index}": probability for index, probability in enumerate(probabilities)
    }
    quantiles_df = exact_quantiles(
        melt(df, [], columns), ["column_name"], "value", named_probabilities
    )
    return {name: values for name, *values in quantiles_df.collect()}


def _fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    origin_fn: Callable[[Column], Column],
    unit_fn: Callable[[Column], Column],
) -> Rescale:
    values = [col(name).cast("double") for name in columns]
    param_exprs = [
        when(
            varies(value, _CONSTANT_TOLERANCE),
            array(origin_fn(value), unit_fn(value), lit(0.0)),
        ).otherwise(
            array(F.min(value), lit(1.0), _CONSTANT_TOLERANCE * F.abs(F.min(value)))
        )
        for value in values
    ]
    return Rescale(dict(zip(columns, df.agg(*param_exprs).first())))
