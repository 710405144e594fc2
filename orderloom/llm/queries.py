"""Queries that run each operator on its full input table, given a Spark session and a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import mixing
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import semi_join_documents
from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.kneser_ney import KneserNeyModel
from orderloom.llm.licences import scan_licences
from orderloom.llm.neighbours import nearest_neighbours
from orderloom.llm.perplexity import classify_quality
from orderloom.llm.suffix_dedup import remove_repeated_passages
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.toxicity import score_toxicity, train_toxicity
from orderloom.llm.url_filter import UrlRule, filter_urls
from orderloom.operators.sizing import repartition_if_small

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from toxicity model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document declares or quotes."""
    return scan_licences(repartition_if_small(read_corpus_table(spark, data_dir)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (Jaccard threshold 0.85, four-word shingles)."""
    return jaccard_join(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    ).orderBy("query_id", "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix with round-robin source weights 1, 2 and 3."""
    doc_sizes = mixing.compute_document_sizes(
        repartition_if_small(read_corpus_table(spark, data_dir))
    )
    targets = mixing.compute_source_targets(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        budget=1.0,
        max_epochs=3,
    )
    return mixing.count_sampled_words(
        doc_sizes, targets, mixing.schedule_mix(doc_sizes, targets)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it passes its language's threshold.

    The model is trained on all documents labelled as good.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    training_docs = semi_join_documents(
        repartition_if_small(docs), labels.filter("quality = 1")
    )
    return classify_quality(docs, KneserNeyModel.train(training_docs), labels=labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``, falling back to models trained on the rules."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        repartition_if_small(docs), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the held-out set."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = score_toxicity(docs, train_toxicity(docs, labels.filter(~is_held_out())))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "worst_term"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document by substring deduplication, with a digest of the remaining text.

    Substrings of at least 50 bytes are removed if they occur in an earlier document.
    """
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
