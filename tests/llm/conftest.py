import os

import pytest

from tabulark.sources.tables import create_literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row count size offset node copies content line start end block group order ids number list value".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, with extra columns to catch collisions."""

    def create_df(rows):
        schema = ", ".join(
            [
                "doc_id long, text string, source string",
                *[f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES],
            ]
        )
        return create_literal_table(
            spark,
            [(*(*row, "web")[:3], *CONFLICTING_COLUMN_NAMES) for row in rows],
            schema,
        )

    return create_df


@pytest.fixture(scope="session")
def embeddings(spark):
    """Build a DataFrame from (vec_id, embedding) rows, with extra columns to catch collisions."""

    def create_df(rows):
        schema = ", ".join(
            [
                "vec_id long, embedding array<double>",
                *[f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES],
            ]
        )
        return create_literal_table(
            spark, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
