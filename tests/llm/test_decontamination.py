import pytest

from reelrank.llm.decontamination import detect_contamination
from reelrank.llm.phrase_index import PhraseIndex
from reelrank.operators import joins
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_report_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    question = random_text(1, 30)
    items = [
        (2, question),
        (10, question),
        (10, question),
        (3, "two, words!"),
        (4, "again " * 11),
        (5, "École"),
    ]
    items += [
        (6, None),
        (7, "?!"),
        (None, "nul byte"),
        (8, "never seen"),
        (9, random_text(2, 14, vocabulary=2)),
    ]
    overlapping_texts = [
        f"{random_text(3, 20_000)} {question.upper().replace(' ', ';-')}",
        question[30:120],
        question[:50],
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *overlapping_texts,
                *(random_text(seed, 200, vocabulary=2) for seed in range(9)),
            ]
        )
    )

    report = detect_contamination(
        PhraseIndex.build(make_dirty_df(spark, rows)),
        table(spark, items, ITEMS_SCHEMA),
        slack=1,
    )
    expected = plain.compute_contamination(dict(rows), items)
    assert collect_by_id(report.drop("near_items")) == {
        doc_id: (*stats, stats[1] > 0) for doc_id, stats in expected.items()
    }


def test_saved_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "x a b rare c d",
        "a b rare x c d",
        "a b rare x x c d",
        "b a rare c d",
        "a b rare c",
        "a b c d d d",
    ]
    PhraseIndex.build(
        table(spark, list(enumerate("y " * 28 + text for text in texts))),
        str(tmp_path / "index"),
    )
    index = PhraseIndex.load(spark, str(tmp_path / "index"))
    phrases = table(
        spark, [(7, "A b, rare c d"), (8, None)], "phrase_id bigint, text string"
    )
    assert collect_by_id(index.search(phrases, slack=1).drop("phrase_id")) == {
        0: (29, 33, 0),
        1: (28, 33, 1),
        3: (28, 32, 1),
    }

    report = (
        detect_contamination(index, phrases.toDF("item_id", "text"), slack=2)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.items, row.near_items) for row in report] == [
        (["7"], []),
        *[([], ["7"])] * 3,
        *[([], [])] * 2,
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    report = detect_contamination(
        PhraseIndex.build(table(spark, [(1, "a b")])), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_by_id(report) == {1: (2, 0, [], [], False)}
