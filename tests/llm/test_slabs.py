import random

import pyarrow as pa
import pytest

from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.slabs import Slabs
from orderloom.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import documents, words
from tests.support import collect_sorted_rows

NUM_COPIES = 1200
TEXT = " ".join(words(random.Random(0), 700))


@pytest.fixture
def docs(spark, configure):
    """Return skewed documents where doc_id 2 exceeds one slab. Small input splits keep slabs at their minimum size."""
    configure("spark.sql.files.maxPartitionBytes", "16m")
    return documents(
        spark, [(1, TEXT[:100]), *[(2, TEXT)] * NUM_COPIES, (3, TEXT)]
    ).repartition(12)


def test_hot_key_is_split_across_slabs(docs):
    slabs = Slabs(docs).map(
        lambda slab: pa.table({"rows": [len(slab.ids)]}), "rows long"
    )
    sizes = [row_count for (row_count,) in slabs.collect()]
    assert sum(sizes) == NUM_COPIES + 2 and max(sizes) < 0.7 * NUM_COPIES


def test_hot_key_rows_are_not_deduplicated_against_each_other(docs):
    span_counts = remove_repeated_passages(docs).groupBy("doc_id", "spans").count()
    assert collect_sorted_rows(span_counts) == [
        (1, [], 1),
        (2, [(0, 100)], NUM_COPIES),
        (3, [(0, len(TEXT))], 1),
    ]


def test_hot_key_rows_are_all_linked_across_slabs(docs):
    groups = jaccard_join(docs).groupBy("doc_id", "component_id", "n_links").count()
    assert collect_sorted_rows(groups) == [
        (1, 1, 0, 1),
        (2, 2, NUM_COPIES, NUM_COPIES),
        (3, 2, NUM_COPIES, 1),
    ]
