"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages except the last
preserve the columns of ``docs``, and empty input produces empty output. Stages that modify the text also update
``n_chars`` if that column is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tabulark.llm import jobs, mixing
from tabulark.llm.frames import deduplicate_by_id
from tabulark.llm.jaccard_join import jaccard_groups
from tabulark.llm.line_dedup import remove_repeated_lines
from tabulark.llm.toxicity import TOXICITY_THRESHOLD
from tabulark.operators.joins import broadcast_if_small
from tabulark.sources.tables import read_table
from tabulark.workspace import JobRun


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a classifier trained on the ``labels`` table. Each row is scored on its own text."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and drop documents left with no words as a result.

    Documents that were already null or blank are kept. After this stage, ``doc_id`` is unique and non-null.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    cleaned = cleaned.filter(
        (size("repeats") == 0) | col("text").rlike(mixing.WORD_PATTERN)
    )
    return _with_text_lengths(cleaned.select("others.*", "text"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Clusters use five-word shingles and a Jaccard threshold of 0.8. Documents with no words are always kept.
    """
    clusters = jaccard_groups(docs, n=5, threshold=0.8)
    duplicate_ids = broadcast_if_small(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    return _align_columns(
        deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "left_anti"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size.

    A document may be kept once, repeated twice under the same id, partially included or dropped. Documents with no
    words contribute nothing to the target and are dropped.
    """
    word_counts = mixing.count_words(docs)
    pieces = mixing.mix(
        word_counts, jobs.mix_targets(mixing.compute_source_sizes(word_counts))
    )
    return _with_text_lengths(
        mixing.build_mixed_documents(docs, word_counts, pieces), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the pieces into sequences that each match the overall source proportions."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each stage's result is written under ``output`` and read by the next stage."""
    run = JobRun(spark, "corpus", output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run.write(name, stage(spark, docs, sf_dir))
    return docs


def _with_text_lengths(df: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        df = df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return _align_columns(df, docs)


def _align_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*[f"`{name.replace('`', '``')}`" for name in docs.columns])
