"""Tests for template line detection and removal. All names and notices are synthetic."""

import random

import pytest

from reelrank.llm.line_templates import (
    TemplateSettings,
    drop_template_lines,
    find_template_lines,
)
from reelrank.operators import joins
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)


def test_templates_mask_variable_fields_and_ignore_prose(spark):
    bylines = [
        f"Posted by {random_text(seed, 1)} on {seed}/3/2024 in {'abc'[seed % 3]}"
        for seed in range(30)
    ]
    rows = [
        (seed, f"{byline}\nPosted by {random_text(seed + 99, 5)}\n{seed}")
        for seed, byline in enumerate(bylines)
    ]
    result_df = find_template_lines(table(spark, rows)).select(
        "doc_id", "line_no", "template", "n_documents"
    )
    assert collect_by_id(result_df) == dict.fromkeys(
        range(30), (0, "Posted by <*> on <*> in <*>", 30)
    )


@pytest.mark.parametrize(
    ("settings", "broadcast_bytes"),
    [
        (TemplateSettings(min_documents=3), joins.BROADCAST_BYTES),
        (TemplateSettings(1, 0.8, 2, keep_first=True), -1),
    ],
)
def test_drop_template_lines_matches_brute_force(
    spark, monkeypatch, settings, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)

    def random_line() -> str:
        return rng.choice([" ", "\t "]).join(
            rng.choices(["a", "b", "c", "é", "x1", "\r"], k=rng.randrange(6))
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(8))) for _ in range(80)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "only here\n" * 20_000,
                *["All rights reserved"] * 4,
            ]
        )
    )
    docs = make_dirty_df(spark, rows)
    cleaned_df = drop_template_lines(docs, settings=settings)
    expected = plain.remove_boilerplate_lines(dict(rows), settings)
    assert cleaned_df.columns == docs.columns and expected != dict(rows)
    assert collect_by_id(cleaned_df.select("doc_id", "text", "lines")) == {
        doc_id: (text, "other") for doc_id, text in expected.items()
    }
