"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import itertools
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelrank.llm import queries, queries_sql
from reelrank.llm.__main__ import main
from reelrank.llm.line_templates import TemplateSettings
from reelrank.session import run_concurrently
from tests.compare import assert_matches_sql
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_dirty_df
from tests.llm.test_packing import validate_and_group_sequences

TABLES = ("documents", "pages", "labels", "benchmark")


def read(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def as_dict(rows: pa.Table, value: str = "text") -> dict:
    return dict(zip(rows[0].to_pylist(), rows[value].to_pylist()))


def token_crc32(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "benchmark_overlap",
        "archived_pages",
        "exact_duplicate_groups",
        "repeated_passage_removal",
    ],
)
def test_job_matches_reference_sql(spark, small_dir, name):
    tables = {table_name: read(small_dir, table_name) for table_name in TABLES}
    result_df = getattr(queries, name)(spark, small_dir).drop("n_near_items")
    assert_matches_sql(
        result_df, small_dir, getattr(queries_sql, name.upper()), **tables
    )


def test_simhash_groups(spark, sample_dir):
    fingerprints = {
        doc_id: plain.simhash(text)
        for doc_id, text in as_dict(read(sample_dir, "documents")).items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in plain.find_connected_components(fingerprints, 4).items()
    }
    assert collect_by_id(queries.simhash_groups(spark, sample_dir)) == expected


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    labels = as_dict(read(sample_dir, "labels"), "toxic")
    assert len(predictions) == read(sample_dir, "documents").num_rows
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.5)
    outcomes = [
        (toxic, predictions[doc_id][2])
        for doc_id, toxic in labels.items()
        if predictions[doc_id][0]
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8


def test_saved_classifier_scores_unlabeled_corpus(spark, small_dir, tmp_path):
    pq.write_table(read(small_dir, "documents"), tmp_path / "documents.parquet")
    expected = collect_by_id(
        queries.toxicity_scores(spark, small_dir, f"{tmp_path}/model")
    )
    assert (
        collect_by_id(
            queries.toxicity_scores(spark, str(tmp_path), f"{tmp_path}/model")
        )
        == expected
    )


def test_written_sequences_match_reported_pieces(spark, small_dir, tmp_path):
    pieces = queries.packed_pieces(
        spark, small_dir, output_dir=f"{tmp_path}/sequences"
    ).collect()
    sequences = as_dict(pq.read_table(tmp_path / "sequences"), "ids")
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_token_jobs(spark, small_dir):
    token_ids = plain.encode_texts(
        dict(sorted(as_dict(read(small_dir, "documents")).items())),
        queries.get_default_tokenizer_path(),
        2,
    )
    offsets = itertools.accumulate(map(len, token_ids.values()), initial=0)
    expected = {
        doc_id: (offset, len(token_ids[doc_id]), token_crc32(token_ids[doc_id]))
        for doc_id, offset in zip(token_ids, offsets)
    }
    assert collect_by_id(queries.stored_tokens(spark, small_dir)) == expected

    pieces = queries.packed_pieces(spark, small_dir).collect()
    n_tokens = sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32
        == token_crc32([*token_ids[piece.doc_id][:-1], 1][piece.start :][:4096])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len(validate_and_group_sequences(pieces, 4096)) <= n_tokens // 4096 + 2


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path
):
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    stage_outputs = [
        pq.read_table(next((tmp_path / name).iterdir()))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.schema.types == read(sample_dir, "documents").schema.types
        for output in stage_outputs
    )
    non_toxic, without_boilerplate, deduplicated, decontaminated = map(
        as_dict, stage_outputs
    )

    labels = as_dict(read(sample_dir, "labels"), "toxic")
    assert sum(
        (doc_id in non_toxic) == toxic for doc_id, toxic in labels.items()
    ) < 0.02 * len(labels)
    assert (
        without_boilerplate
        == plain.remove_boilerplate_lines(non_toxic, TemplateSettings(keep_first=True))
        != non_toxic
    )
    assert as_dict(stage_outputs[1], "n_chars") == {
        doc_id: len(text) for doc_id, text in without_boilerplate.items()
    }
    groups = plain.find_connected_components(
        {doc_id: plain.simhash(text) for doc_id, text in without_boilerplate.items()}, 4
    )
    assert (
        deduplicated
        == {doc_id: without_boilerplate[doc_id] for doc_id in groups.values()}
        != without_boilerplate
    )
    report = plain.compute_contamination(
        deduplicated, list(as_dict(read(sample_dir, "benchmark")).items())
    )
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in deduplicated.items()
            if not report[doc_id][1]
        }
        != deduplicated
    )
    assert {
        piece.doc_id
        for sequence_pieces in validate_and_group_sequences(pieces, 4096).values()
        for piece in sequence_pieces
    } == set(decontaminated)

    resumed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert resumed_df.count() == len(pieces) and len(list(tmp_path.glob("*/*"))) == len(
        corpus_pipeline.STAGES
    )


def test_every_stage_handles_dirty_rows(spark, small_dir):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = make_dirty_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    results = run_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, small_dir).toArrow(),
        corpus_pipeline.STAGES,
    )
    assert all(result.column_names == docs.columns for result in results[:-1])
    assert [len(set(result["doc_id"].to_pylist()) - {None}) for result in results] == [
        12,
        12,
        10,
        12,
        12,
    ]


def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path):
    for name in TABLES:
        pq.write_table(read(small_dir, name)[:0], tmp_path / f"{name}.parquet")
    jobs = [*queries.JOBS, corpus_pipeline.run]
    assert run_concurrently(
        spark, lambda job: job(spark, str(tmp_path)).collect(), jobs
    ) == [[]] * len(jobs)


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(
        [
            "archived_pages",
            small_dir,
            "--set",
            f"output_dir={tmp_path}/archive",
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert (
        pq.read_table(tmp_path / "report").num_rows == read(small_dir, "pages").num_rows
    )
    assert list(tmp_path.glob("archive/files/*.warc.zst"))
