"""Build a training mix from ``documents``, removing toxicity, near-duplicates, repeated passages and benchmark leaks.

Each stage takes the session, the previous stage's output and the corpus table directory. Null and empty texts pass
every filter and have zero weight in the mix. Rows with a null ``doc_id`` cannot be evaluated and are dropped in the
first stage; rows that share an id are kept or dropped together. Columns outside the ``documents`` schema are dropped.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import mixing
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import anti_join_documents
from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.queries import SOURCE_WEIGHTS, is_held_out
from orderloom.llm.suffix_dedup import remove_repeated_passages
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.toxicity import score_toxicity, train_toxicity
from orderloom.sources.scratch import ScratchSpace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_toxicity(read_corpus_table(spark, sf_dir), labels)
    return _exclude_documents(docs, score_toxicity(docs, model).filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    components = jaccard_join(docs, shingle_words=5, threshold=0.8, count_links=False)
    return _exclude_documents(docs, components.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove characters in 50-byte substrings seen in earlier documents. Drop documents that lose all their text."""
    flagged = docs.withColumn("has_text", F.col("text").isNotNull())
    deduplicated = remove_repeated_passages(
        flagged,
        min_bytes=50,
        whole_characters=True,
        carry=["lang", "source", "has_text"],
    )
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    remaining = deduplicated.filter("length(kept) > 0 OR n_bytes = 0").withColumn(
        "text", text
    )
    return _recompute_n_chars(remaining).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark."""
    hits = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )
    return _exclude_documents(docs, hits.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per scheduled document and ``epoch``, with its ``slot`` in the mix and the words ``taken``."""
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        budget=1.0,
        max_epochs=3,
    )
    return _recompute_n_chars(
        mixing.build_mixed_documents(
            docs.select(*COLUMNS), mixing.schedule_mix(doc_sizes, targets)
        )
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored as Parquet until the next has been written."""
    docs = read_corpus_table(spark, sf_dir)
    previous_scratch = nullcontext()
    for _, stage in PIPELINE_STAGES:
        scratch = ScratchSpace(spark)
        with previous_scratch:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return anti_join_documents(
        docs.filter("doc_id IS NOT NULL").select(*COLUMNS), excluded
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
