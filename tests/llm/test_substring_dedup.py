import random

import pytest

from reelrank.llm.corpus import normalize_documents
from reelrank.llm.substring_dedup import remove_repeats
from reelrank.llm.suffix_sieve import find_repeat_candidates
from reelrank.llm.suffix_trees import find_maximal_repeats
from reelrank.operators import joins
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)


def patchwork(seed: int) -> str:
    """Build a document that interleaves passages from a shared text with seed-specific words."""
    rng = random.Random(seed)
    shared_words = random_text(0, 120).split()
    starts = [rng.randrange(100) for _ in range(3)]
    return "\n".join(
        " ".join(
            [
                *shared_words[start : start + rng.randrange(8, 40)],
                random_text(seed * 999 + start, 3),
            ]
        )
        for start in starts
    )


def test_remove_repeats_matches_brute_force(spark):
    long_text = random_text(5, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(patchwork, range(1, 30)),
        long_text,
        long_text[9000:],
        long_text.upper(),
    ]
    rows = list(enumerate(texts, -4))
    duplicate_positions = plain.find_duplicate_word_positions(dict(rows), 13)
    actual = collect_by_id(remove_repeats(make_dirty_df(spark, rows)))
    assert set(actual) == set(duplicate_positions)
    for doc_id, text in rows:
        words, (cleaned_text, *counts) = plain.words(text), actual[doc_id]
        assert plain.words(cleaned_text) == [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions[doc_id]
        ]
        assert counts == [len(words), len(duplicate_positions[doc_id])]
        assert duplicate_positions[doc_id] or cleaned_text == (text or "")


@pytest.mark.parametrize(
    ("group_leaves", "broadcast_bytes"), [(300, joins.BROADCAST_BYTES), (20, -1)]
)
def test_repeats_are_valid_maximal_and_complete_regardless_of_tree_partitioning(
    spark, monkeypatch, group_leaves, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    texts = dict(
        enumerate(
            [
                *(random_text(seed, 60, vocabulary=4) for seed in range(20)),
                *["la " * 90] * 3,
                patchwork(1),
            ]
        )
    )
    texts[99] = f"before {texts[23]} after"
    repeats = find_maximal_repeats(
        normalize_documents(table(spark, list(texts.items()))), 3, group_leaves
    ).collect()

    spans_by_doc = {doc_id: [] for doc_id in texts}
    for doc_id, start, length, source_id, source_start in repeats:
        passage = plain.words(texts[doc_id])[start:][:length]
        assert (
            source_id < doc_id
            and length >= 3
            and passage == plain.words(texts[source_id])[source_start:][:length]
        )
        spans_by_doc[doc_id].append(set(range(start, start + length)))
    assert {
        doc_id: set().union(*spans) for doc_id, spans in spans_by_doc.items()
    } == plain.find_duplicate_word_positions(texts, 3)
    assert not any(
        span < other
        for spans in spans_by_doc.values()
        for span in spans
        for other in spans
    )
    assert len(spans_by_doc[99]) == 1


def test_finds_repeat_candidates_across_multiple_buckets(spark):
    rows = [
        (1, random_text(1, 500)),
        (2, random_text(2, 500)),
        (3, f"x {random_text(1, 20)} y"),
        (4, "la " * 14),
    ]
    actual = collect_by_id(
        find_repeat_candidates(table(spark, rows), 13, bucket_bytes=200)
    )
    assert actual == {1: (list(range(8)),), 3: (list(range(1, 9)),), 4: ([0, 1],)}
