"""Helpers for the text operator tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row slab shard size score keep spans kept count key gram rank slot block target weight host rule".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of id, text and ``extra_schema`` columns, plus the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, f"doc_id bigint, text string{extra_schema}", rows)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int, vocab_size: int = 5000
) -> str:
    """Randomly replace, insert or delete up to ``num_edits`` tokens, and return the joined text."""
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randrange(2)] = words(
            rng, rng.randrange(2), vocab_size
        )
    return " ".join(edited)
