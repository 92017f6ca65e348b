"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All stages
but the last preserve the input columns, so extra columns pass through regardless of name. Null text is treated
as empty, and empty input produces empty output. From the second stage on, rows with a null id are dropped and
rows are deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.corpus import read_corpus
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.line_templates import TemplateSettings, drop_template_lines
from reelrank.llm.packing import pack
from reelrank.llm.queries import (
    SEQUENCE_TOKENS,
    load_or_train_toxicity_model,
    build_document_pieces,
)
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.llm.toxicity import drop_toxic
from reelrank.sources import files
from reelrank.sources.workspace import new_workspace_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, load_or_train_toxicity_model(spark, sf_dir))


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines from the texts and update ``n_chars``.

    Each template is kept in the first document that contains it. Every line of a heavily duplicated
    text recurs, and one copy must reach the next stage intact.
    """
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return drop_template_lines(
        docs, settings=TemplateSettings(keep_first=True), length_col=length_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near duplicates. Texts emptied by line deduplication form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), window_words=10
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``."""
    return pack(build_document_pieces(docs), SEQUENCE_TOKENS).pieces


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_template_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet that the next stage reads back.

    Rerunning with the same ``work_dir`` resumes after the last completed stage.
    """
    work_dir = work_dir or new_workspace_path(spark, "pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = files.write_once(
            spark,
            f"{work_dir}/{name}",
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(stage_dir)
    return docs
