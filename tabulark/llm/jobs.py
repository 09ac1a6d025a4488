"""Jobs that run each operator on a full input table with production settings and return a compact report.

``data_dir`` must contain ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from tabulark.llm import impact_search, mixing
from tabulark.llm.embedding_dedup import find_embedding_duplicates
from tabulark.llm.frames import content_hash, repartition_if_small
from tabulark.llm.jaccard_join import jaccard_groups
from tabulark.llm.line_dedup import remove_repeated_lines
from tabulark.llm.packing import pack_documents
from tabulark.llm.secret_scan import RULES, find_secrets
from tabulark.llm.sharding import assign_shards
from tabulark.llm.substring_dedup import remove_repeated_substrings
from tabulark.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from tabulark.operators.joins import broadcast_if_small, join_null_safe
from tabulark.sources.tables import create_literal_table, read_table

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets. ``base_sha256`` is a hash of the spans matched by the fixed rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ],
        sha2(format_spans(filter_by_kind(*[rule.kind for rule in RULES])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(docs, read_table(spark, data_dir, "labels")).score("text")
    scored_df = repartition_if_small(docs).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        content_hash(text).alias("content"),
    )
    sharded_df = assign_shards(
        docs, col("content"), col("size"), col("doc_id"), shards=num_shards
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the top ``k`` inner-product matches for each embedding whose id is a multiple of ``query_stride``."""
    vectors = impact_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    queries = vectors.filter(col("vec_id") % query_stride == 0)
    return impact_search.search(impact_search.build_index(vectors), queries, k)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line runs removed, along with the removed runs."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document, including repeats, with its source's size and target."""
    doc_sizes = mixing.count_words(read_table(spark, data_dir, "documents"))
    source_sizes = mixing.compute_source_sizes(doc_sizes)
    targets = mix_targets(source_sizes)
    sampled_counts = (
        mixing.mix(doc_sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("taken"))
    )
    sources = [(source, size, targets[source]) for source, size in source_sizes.items()]
    sources = broadcast_if_small(
        create_literal_table(
            spark, sources, "source string, source_size long, target double"
        )
    )
    report = (
        join_null_safe(doc_sizes, sources, ["source"])
        .join(sampled_counts, "doc_id", "left")
        .fillna({"taken": 0})
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and flag the first of each group as ``kept``."""
    groups = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated substrings of at least 200 bytes, and a hash of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), n=4, threshold=0.85)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def mix_targets(source_sizes: dict[mixing.Source, int]) -> dict[mixing.Source, float]:
    """Split ``MIX_BUDGET_RATIO`` times the total word count across sources, weighted round-robin by ``SOURCE_WEIGHTS``."""
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.compute_capped_targets(
        source_sizes, weights, MIX_BUDGET_RATIO * sum(source_sizes.values()), MAX_EPOCHS
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the production tokenizer in ``tokenizer_dir``, which defaults to local ``$TOKENIZER_DIR``."""
    base_uri = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    pieces = pack_documents(
        docs, f"{base_uri}/{TOKENIZER_FILE}", EOS_TOKEN_ID
    ).withColumn("ids_crc32", crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "queued_at",
        "ids",
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
