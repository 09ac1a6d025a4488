"""Build a distributed suffix array over symbol strings and find the longest previous factor (LPF) of each suffix.

Each suffix is a row: ``doc_id`` and ``line`` give its start position, ``symbol`` is its first symbol and ``length`` is
its symbol count. The suffixes of a string have consecutive line numbers. "Earlier" refers to (``doc_id``, ``line``) order.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zip_with,
)

from tabulark.operators.ranking import with_ordinal
from tabulark.operators.reshape import stack
from tabulark.session import ship_package
from tabulark.workspace import materialize_parquet

BLOCK_SUFFIXES = 1 << 15
BLOCKS_PER_MERGE = 64
PROBES = 32


class _SuffixEntry(NamedTuple):
    """A suffix array row. ``common`` is the length of its longest common prefix (LCP) with the previous row."""

    rank: float
    doc_id: float
    line: int
    common: int


def rank_prefixes(suffixes_df: DataFrame) -> DataFrame:
    """Replace ``symbol`` with ``ranks``, an array computed by prefix doubling that serves as the suffix sort key.

    Round ``r`` ranks the first ``2 ** r`` symbols by sorting the distinct rank pairs of their two halves. A suffix is
    marked ``settled``, and its array stops growing, once a longer prefix cannot change its order. A document is dropped
    from later rounds once all of its suffixes are settled.
    """
    initial_cols = {"ranks": array().cast("array<long>"), "settled": lit(False)}
    active_df = suffixes_df.withColumnRenamed("symbol", "key").withColumns(initial_cols)
    finished_dfs = []
    prefix_length = 1
    doc_window = Window.partitionBy("doc_id")
    while True:
        is_final = (count("*") == 1) | (F.max("length") <= prefix_length)
        keys_df = (
            active_df.groupBy("key")
            .agg(is_final.alias("is_final"))
            .repartitionByRange("key")
        )
        keys_df = keys_df.sortWithinPartitions("key").withColumn(
            "rank", monotonically_increasing_id()
        )
        next_rank = when(
            col("length") > prefix_length,
            lead("rank", prefix_length).over(doc_window.orderBy("line")),
        ).otherwise(-1)
        is_settled = col("settled") | col("is_final")
        ranked_df = active_df.join(keys_df, "key").select(
            "doc_id",
            "line",
            "length",
            when(col("settled"), col("ranks"))
            .otherwise(array_append("ranks", col("rank")))
            .alias("ranks"),
            struct("rank", next_rank.alias("following")).alias("key"),
            is_settled.alias("settled"),
            F.min(is_settled).over(doc_window).alias("done"),
        )
        done_df, active_df = _materialize_and_split(ranked_df, "suffixes")
        finished_dfs.append(done_df.drop("key", "settled"))
        if active_df is None:
            return stack(finished_dfs)
        prefix_length *= 2


def compute_lcp(pairs_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Add the LCP length as ``common`` to pairs of distinct suffixes (``left`` and ``right`` structs from ``ranked_df``).

    If the ranks match in exactly the first ``r`` rounds, the LCP length is in ``[2 ** (r - 1), 2 ** r)``. Each
    iteration narrows that ``span`` by comparing ranks at up to ``PROBES`` offsets within it, until one value remains.
    """
    lower_bound = _lcp_lower_bound("left.ranks", "right.ranks")
    finished_dfs = []
    active_df = pairs_df.withColumns({"common": lower_bound, "span": lower_bound})
    while True:
        done_df, active_df = _materialize_and_split(
            active_df.withColumn("done", col("span") <= 1), "prefixes"
        )
        finished_dfs.append(done_df)
        if active_df is None:
            return stack(finished_dfs)
        probes_df = active_df.withColumn("stride", ceil(col("span") / PROBES))
        probes_df = probes_df.withColumn(
            "at", explode(expr("sequence(common, common + span - 1, stride)"))
        )
        for side in ("left", "right"):
            lookup_df = ranked_df.selectExpr(
                "doc_id AS its_doc", "line AS its_line", f"ranks AS {side}_ranks"
            )
            join_condition = expr(
                f"its_doc = {side}.doc_id AND its_line = {side}.line + at AND at < {side}.length"
            )
            probes_df = probes_df.join(lookup_df, join_condition, "left").drop(
                "its_doc", "its_line"
            )
        mismatches_df = probes_df.filter(
            _lcp_lower_bound("left_ranks", "right_ranks") < col("stride")
        )
        active_df = mismatches_df.groupBy(*pairs_df.columns).agg(
            F.min("at").alias("common"), F.min("stride").alias("span")
        )


def find_longest_previous_factors(
    suffixes_df: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return ``doc_id``, ``line`` and the LPF length ``copied`` for each suffix with a prefix that also occurs earlier.

    Identical suffixes are deduplicated to the earliest one in the suffix array; the others match over their full
    length. Tasks resolve the LCP intervals within blocks of the array. The few rows whose interval crosses a block
    boundary carry over to progressively larger blocks, so even very large intervals are split across tasks.
    """
    ship_package(suffixes_df.sparkSession)
    ranked_df = rank_prefixes(suffixes_df)
    earliest_df = ranked_df.groupBy("ranks").agg(
        F.min(struct("doc_id", "line", "length", "ranks")).alias("right")
    )
    suffix_array_df = with_ordinal(earliest_df, [], ["ranks"])
    duplicates_df = ranked_df.join(suffix_array_df, "ranks").filter(
        "doc_id <> right.doc_id OR line <> right.line"
    )
    factors_df = duplicates_df.select("doc_id", "line", col("length").alias("copied"))

    previous_df = suffix_array_df.selectExpr("ordinal + 1 AS rank", "right AS left")
    pairs_df = suffix_array_df.selectExpr(
        "ordinal AS rank", "right.doc_id", "right.line", "right"
    ).join(previous_df, "rank", "left")
    entries_df = compute_lcp(pairs_df, ranked_df)
    num_rows = suffix_array_df.count()
    block_size = block_suffixes
    is_final_pass = False
    while not is_final_pass:
        is_final_pass = num_rows <= block_size
        resolved_df, entries_df = _materialize_and_split(
            _resolve_blocks(entries_df, block_size, is_final_pass), "intervals"
        )
        matches_df = resolved_df.filter("common > 0").select(
            "doc_id", "line", col("common").alias("copied")
        )
        factors_df = factors_df.unionByName(matches_df)
        block_size = block_size * BLOCKS_PER_MERGE
    return factors_df


def _resolve_blocks(
    entries_df: DataFrame, block_size: int, is_final_pass: bool
) -> DataFrame:
    """Traverse each block's LCP intervals bottom-up. For rows marked ``done``, ``common`` is the LPF length.

    A row is resolved once the neighbor with which it has the longer LCP starts earlier. That neighbor represents it in
    all enclosing intervals, so the row is removed.
    """

    def resolve_block(table):
        rows = map(
            _SuffixEntry._make,
            zip(
                *table.sort_by("rank").select(_SuffixEntry._fields).to_pydict().values()
            ),
        )
        sentinel = [_SuffixEntry(math.inf, math.inf, 0, 0)] * is_final_pass
        resolved, pending = [], []
        for row in [*rows, *sentinel]:
            while pending:
                top = pending[-1]
                resolved_by_left = (
                    len(pending) > 1
                    and top.common >= row.common
                    and pending[-2][1:3] < top[1:3]
                )
                resolved_by_right = row.common >= top.common and (
                    row[1:3] < top[1:3] or row.common == 0
                )
                if not (resolved_by_left or resolved_by_right):
                    break
                resolved.append((*pending.pop()[:3], max(top.common, row.common), True))
                row = _SuffixEntry(*row[:3], min(top.common, row.common))
            pending.append(row)
        result = (
            resolved if is_final_pass else resolved + [(*row, False) for row in pending]
        )
        return pa.table(
            [pa.array(column) for column in zip(*result)],
            [*_SuffixEntry._fields, "done"],
        )

    blocks = entries_df.select(
        *_SuffixEntry._fields, expr(f"rank div {block_size}").alias("block")
    ).groupBy("block")
    return blocks.applyInArrow(
        resolve_block, "rank long, doc_id long, line long, common long, done boolean"
    )


def _lcp_lower_bound(left_ranks: str, right_ranks: str) -> Column:
    """Return the LCP lower bound implied by the ranks of two distinct suffixes: a power of two, or 0."""
    matching_rounds = array_size(
        F.filter(
            zip_with(left_ranks, right_ranks, lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    return floor(F.pow(2, coalesce(matching_rounds, lit(0)) - 1))


def _materialize_and_split(
    df: DataFrame, name: str
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``df`` and return its ``done`` rows and its remaining rows (``None`` if there are none)."""
    observation = Observation()
    df = materialize_parquet(
        df.observe(observation, count_if(~col("done")).alias("open")), name
    )
    return df.filter("done").drop("done"), (
        df.filter("NOT done").drop("done") if observation.get["open"] else None
    )
