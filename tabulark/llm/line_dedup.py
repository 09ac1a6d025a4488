"""Line-level deduplication, using a suffix array over each document's sequence of line ids to find repeated runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabulark.llm.frames import (
    content_hash,
    join_aggregate,
    bind_once,
    deduplicate_by_id,
    repartition_if_small,
)
from tabulark.llm.suffix_array import find_longest_previous_factors
from tabulark.operators.joins import broadcast_if_small
from tabulark.workspace import materialize_parquet

_WORD_CHARACTER = r"[^\s\p{Z}\p{Punct}\p{P}]"
_LONG_RUN_CHARS = 50


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Remove duplicate line runs, adding the original ``n_lines`` and the removed ``repeats`` (``line``, ``n_lines``).

    Lines are split on line feeds, indexed from 0 and compared exactly. A repeat is a maximal run of lines that also
    starts earlier, either in a document with a smaller id or in the same document. A repeat of any length is removed
    if it contains a word character (anything but whitespace and punctuation). Otherwise it must have at least 50
    characters, so a brace or a blank line is removed only as part of a longer run. Runs shorter than ``min_lines`` or
    ``min_chars`` are kept. Runs are detected on the original input, and may overlap each other and their earlier
    occurrence. The first occurrence of every line is always kept.

    A null text stays null and has zero lines; a text with all its lines removed becomes empty. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the row with the greatest text. Existing ``n_lines`` and
    ``repeats`` columns are overwritten.
    """
    docs = deduplicate_by_id(docs)
    runs = _find_repeated_runs(repartition_if_small(docs.select("doc_id", "text")))
    runs = runs.filter(col("has_word") | (col("n_chars") >= _LONG_RUN_CHARS))
    runs = runs.filter((col("n_lines") >= min_lines) & (col("n_chars") >= min_chars))
    runs = runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("line", "n_lines"))).alias("repeats")
    )

    def rebuild_text(lines: Column) -> Column:
        removed_indices = flatten(
            transform(
                "repeats", lambda run: sequence(run.line, run.line + run.n_lines - 1)
            )
        )
        retained_indices = array_except(
            sequence(lit(0).cast("long"), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    joined_df = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(runs), "doc_id", "left"
    )
    text = col("row.text")
    lines = split("row.text", "\n")
    row = col("row").withField(
        "text",
        when(col("repeats").isNull(), text).otherwise(bind_once(lines, rebuild_text)),
    )
    row = row.withField("n_lines", coalesce(array_size(lines), lit(0)).cast("long"))
    return joined_df.select(
        row.withField("repeats", coalesce("repeats", array())).alias("row")
    ).select("row.*")


def _find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return each maximal repeated run as ``doc_id``, starting ``line``, ``n_lines``, ``n_chars`` and ``has_word``."""
    lines = materialize_parquet(_build_duplicate_line_suffixes(docs), "repeating-lines")
    matches = find_longest_previous_factors(
        lines.select("doc_id", "line", "symbol", "length")
    )
    last_line = col("line") + col("copied") - 1
    is_subsumed = (
        lag(last_line)
        .over(Window.partitionBy("doc_id").orderBy("line"))
        .eqNullSafe(last_line)
    )
    runs = matches.withColumns(
        {"last": last_line, "inside_longer": is_subsumed}
    ).filter("NOT inside_longer")

    starts = lines.select(
        "doc_id", "line", (col("chars_so_far") - col("chars")).alias("chars_before")
    )
    ends = lines.select(
        "doc_id", col("line").alias("last"), "chars_so_far", "last_with_word"
    )
    runs = runs.join(starts, ["doc_id", "line"]).join(ends, ["doc_id", "last"])
    size_exprs = ["copied AS n_lines", "chars_so_far - chars_before AS n_chars"]
    return runs.selectExpr(
        "doc_id", "line", *size_exprs, "last_with_word >= line AS has_word"
    )


def _build_duplicate_line_suffixes(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as suffixes. Unique lines end a suffix, as no repeat can span them."""
    lines = docs.select("doc_id", posexplode(split("text", "\n"))).select(
        "doc_id",
        col("pos").cast("long").alias("line"),
        content_hash("col").alias("symbol"),
        length("col").alias("chars"),
        col("col").rlike(_WORD_CHARACTER).alias("has_word"),
    )
    lines = materialize_parquet(lines, "lines")
    lines = join_aggregate(
        lines,
        lines.groupBy("symbol").count().filter("count > 1"),
        "symbol",
        "left_semi",
    )

    doc_window = Window.partitionBy("doc_id").orderBy("line")
    island_id = col("line") - row_number().over(doc_window)
    lines = lines.withColumns(
        {"string": island_id, "chars_so_far": F.sum("chars").over(doc_window)}
    )
    lines = lines.withColumn(
        "last_with_word", F.max(expr("IF(has_word, line, -1)")).over(doc_window)
    )
    return lines.withColumn(
        "length",
        F.max("line").over(Window.partitionBy("doc_id", "string")) - col("line") + 1,
    )
