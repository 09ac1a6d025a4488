"""Point-in-time aggregates as of many dates, without joining every date to every earlier event.

The as-of events are called anchors. Within a scope, such as a championship, the days that have an anchor are numbered
1, 2, ... as steps, and every event is assigned the first step at which it is visible. Facts are aggregated per step,
accumulated over a window with at most one row per day, and forward-filled until the next change. The cost is
linear in the size of the input and output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tabulark.operators.joins import broadcast_if_small, checkpoint_and_check_size
from tabulark.operators.ranking import top_n_per_group, with_ordinal
from tabulark.workspace import checkpoint

MAX_CHUNK_VALUES = 500
# A sketch of this size has a rank error of about 0.15%, and is exact for up to this many values.
SKETCH_SIZE = 2_000


class Timeline:
    """An event calendar for computing point-in-time results as of its anchor events.

    ``calendar`` has one row per event, identified by ``key``, with a date in ``date_col`` and non-null ``scope``
    columns. In results, the ``key`` column identifies the anchor.
    """

    def __init__(
        self,
        calendar: DataFrame,
        key: str,
        date_col: str,
        scope: Sequence[str],
        is_anchor: Column,
    ) -> None:
        self.spark = calendar.sparkSession
        self.key = key
        self.day = date_col
        self.scope = list(scope)
        scope_window = Window.partitionBy(*scope)
        days = calendar.groupBy(*scope, date_col).agg(
            F.max(is_anchor.cast("int")).alias("_has_anchor")
        )
        steps = days.withColumns(
            {
                "step": F.sum("_has_anchor").over(scope_window.orderBy(date_col))
                - col("_has_anchor")
                + 1,
                "last_step": F.sum("_has_anchor").over(scope_window),
            }
        )
        self._calendar, is_small = checkpoint_and_check_size(
            calendar.join(steps, [*scope, date_col])
        )
        # If the full calendar is small enough to broadcast, so is any subset of it.
        self._hinted = broadcast if is_small else lambda df: df
        self._anchors = self._hinted(
            self._calendar.filter(is_anchor).select(key, *scope, "step")
        )

    def place(
        self,
        facts: DataFrame,
        event_filter: Column,
        same_day: bool,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Join facts to the events matching ``event_filter``, adding the scope, step and ``carry`` columns.

        With ``same_day``, events on an anchor's own date are visible to it. Facts visible to no anchor are dropped.
        """
        return facts.join(
            self._hinted(self._visible(event_filter, same_day, carry)), self.key
        )

    def last_events(self, event_filter: Column, n: int) -> DataFrame:
        """Return each anchor's last ``n`` matching events from earlier days, as ``past_key`` and ``past_day``."""
        visible = self._visible(event_filter, same_day=False, carry=[self.day])
        recent = top_n_per_group(
            visible, [*self.scope, "step"], [desc(self.day), desc(self.key)], n
        )
        filled = _forward_fill(
            recent,
            Window.partitionBy(*self.scope).orderBy(self.day, self.key),
            lifetime=n,
        )
        past_cols = [col(self.key).alias("past_key"), col(self.day).alias("past_day")]
        return self._at_anchors(filled.select(*self.scope, "step", *past_cols))

    def running_sums(
        self, facts: DataFrame, entity: str, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Return each entity's cumulative sums as of every anchor, starting from its first fact."""
        window = Window.partitionBy(*self.scope, entity).orderBy("step")
        per_step = self._per_step(facts, entity).agg(
            *[F.sum(value).alias(name) for name, value in measures.items()]
        )
        totals = per_step.withColumns(
            {name: F.sum(name).over(window) for name in measures}
        )
        return self._at_anchors(_forward_fill(totals, window))

    def running_median_sketch(
        self, facts: DataFrame, entity: str, value_col: str
    ) -> DataFrame:
        """Approximate ``running_median`` using mergeable KLL sketches, whose size does not grow with the history."""
        window = Window.partitionBy(*self.scope, entity).orderBy("step")
        sketches = self._per_step(facts, entity).agg(
            kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("_sketch")
        )
        merged = sketches.withColumn(
            "_sketch", kll_merge_agg_double("_sketch", SKETCH_SIZE).over(window)
        )
        medians = merged.withColumns(
            {
                "value_count": kll_sketch_get_n_double("_sketch"),
                "median": kll_sketch_get_quantile_double("_sketch", lit(0.5)),
            }
        )
        return self._at_anchors(_forward_fill(medians.drop("_sketch"), window))

    def running_median(
        self,
        facts: DataFrame,
        entity: str,
        value_col: str,
        chunk_size: int = MAX_CHUNK_VALUES,
    ) -> DataFrame:
        """Return the ``value_count`` and exact ``median`` of each entity's non-null values as of every anchor.

        An entity's values are sorted into chunks of bounded size; nearly all entities need only one. At each step,
        the cumulative chunk counts identify the chunks containing the middle values, and only those are searched.
        """
        keys = [*self.scope, entity]
        counts = self._per_step(
            facts.filter(col(value_col).isNotNull()),
            entity,
            col(value_col).alias("value"),
        ).count()
        chunked = _with_chunk_id(checkpoint(counts), keys, chunk_size)
        window = Window.partitionBy(*keys, "_chunk").orderBy("step")
        chunk_counts = self._per_step(chunked, entity, "_chunk").agg(
            F.sum(F.sum("count")).over(window).alias("_seen")
        )

        step_window = Window.partitionBy(*keys, "step")
        chunk_offset = F.sum("_seen").over(step_window.orderBy("_chunk")) - col("_seen")
        middle = expr(
            "array_distinct(array((value_count - 1) div 2 - _before, value_count div 2 - _before))"
        )
        median_chunks = (
            _forward_fill(chunk_counts, window)
            .withColumns(
                {
                    "value_count": F.sum("_seen").over(step_window),
                    "_before": chunk_offset,
                }
            )
            .withColumn("_rank", explode(middle))
            .filter(col("_rank").between(0, col("_seen") - 1))
        )
        items = sort_array(collect_list(struct("value", "step", "count"))).alias(
            "_items"
        )
        visible_items = F.filter("_items", lambda item: item.step <= col("step"))
        joined = median_chunks.join(
            chunked.groupBy(*keys, "_chunk").agg(items), [*keys, "_chunk"]
        ).withColumn("_items", visible_items)
        # If every item has a count of 1, the rank can be used directly as an array index.
        middle = when(
            size("_items") == col("_seen"),
            get("_items", col("_rank").cast("int")).value,
        )
        middle = middle.otherwise(_value_at_rank(col("_items"), col("_rank")))
        middle_values = joined.select(
            *keys, "step", "value_count", middle.alias("_middle")
        )
        return (
            self._at_anchors(middle_values)
            .groupBy(self.key, entity)
            .agg(
                F.max("value_count").alias("value_count"),
                avg("_middle").alias("median"),
            )
        )

    def _visible(
        self, event_filter: Column, same_day: bool, carry: Sequence[str]
    ) -> DataFrame:
        step = col("step") if same_day else col("step") + col("_has_anchor")
        events = self._calendar.filter(event_filter & (step <= col("last_step")))
        return events.select(
            self.key, *self.scope, *carry, step.alias("step"), "last_step"
        )

    def _per_step(self, facts: DataFrame, *keys: Column | str) -> GroupedData:
        return facts.groupBy(*self.scope, *keys, "step", "last_step")

    def _at_anchors(self, by_step: DataFrame) -> DataFrame:
        join_keys = [*self.scope, "step"]
        other_cols = [
            name for name in by_step.columns if name not in (*join_keys, "last_step")
        ]
        return by_step.join(self._anchors, join_keys).select(self.key, *other_cols)


def _forward_fill(df: DataFrame, window: WindowSpec, lifetime: int = 1) -> DataFrame:
    """Forward-fill each row from its own step until it is superseded by the row ``lifetime`` positions later."""
    end_step = coalesce(lead("step", lifetime).over(window) - 1, "last_step")
    intervals = df.withColumn("_until", end_step).filter(col("step") <= col("_until"))
    return intervals.withColumn("step", explode(sequence("step", "_until"))).drop(
        "_until"
    )


def _with_chunk_id(counts: DataFrame, keys: list[str], chunk_size: int) -> DataFrame:
    """Assign a ``_chunk`` ID to every ``chunk_size`` rows of a group in value order, sorting only oversized groups."""
    large_groups = checkpoint(
        counts.groupBy(*keys).count().filter(col("count") > chunk_size).select(*keys)
    )
    if large_groups.isEmpty():
        return counts.withColumn("_chunk", lit(0))
    large_groups = broadcast_if_small(large_groups)
    numbered = with_ordinal(
        counts.join(large_groups, keys, "left_semi"), keys, ["value", "step"]
    )
    chunked = numbered.select(
        *counts.columns, expr(f"ordinal div {chunk_size}").alias("_chunk")
    )
    return (
        counts.join(large_groups, keys, "left_anti")
        .withColumn("_chunk", lit(0))
        .unionByName(chunked)
    )


def _value_at_rank(items: Column, rank: Column) -> Column:
    """Return the value at the zero-based ``rank`` in a sorted array of values and their counts."""

    def merge(acc: Column, item: Column) -> Column:
        value = when(acc.skip >= 0, item.value).otherwise(acc.value)
        return struct((acc.skip - item["count"]).alias("skip"), value.alias("value"))

    return aggregate(
        items,
        struct(rank.alias("skip"), lit(None).cast("double").alias("value")),
        merge,
    ).value
