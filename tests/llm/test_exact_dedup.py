import hashlib

import pytest

from reelrank.llm.corpus import normalize_documents
from reelrank.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "ONE",
    "one ",
    ":one",
    "É",
    "é",
    *(random_text(seed % 40, 5) for seed in range(90)),
]
ROWS = list(enumerate(TEXTS, -5))


@pytest.mark.parametrize(
    ("keep", "ignore_case", "hash_bits"),
    [("smallest", False, 128), ("largest", True, 4)],
)
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, keep, ignore_case, hash_bits
):
    normalized_texts = {
        doc_id: plain.ascii_lower(text) if ignore_case else text or ""
        for doc_id, text in ROWS
    }
    expected = {}
    for doc_id, text in normalized_texts.items():
        group = [
            other_id
            for other_id in normalized_texts
            if normalized_texts[other_id] == text
        ]
        canonical_id = min(group) if keep == "smallest" else max(group)
        expected[doc_id] = (
            canonical_id,
            len(group),
            canonical_id == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
    result_df = find_exact_duplicates(
        make_dirty_df(spark, ROWS),
        keep=keep,
        ignore_case=ignore_case,
        hash_bits=hash_bits,
    )
    assert collect_by_id(result_df) == expected


def test_drop_duplicates_preserves_columns_with_custom_column_names(spark):
    docs = table(
        spark,
        [(3, "a", "x"), (2, "a", "y"), (5, None, "z")],
        "key bigint, body string, doc_id string",
    )
    assert collect_by_id(drop_exact_duplicates(docs, "key", "body")) == {
        2: ("a", "y"),
        5: (None, "z"),
    }


def test_normalize_documents_keeps_max_text_for_duplicate_ids(spark):
    docs = table(spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")])
    assert collect_by_id(normalize_documents(docs)) == {1: ("b",), 2: ("",)}
