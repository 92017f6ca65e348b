"""Corpus jobs. Each applies one operator to a full table in a data directory and returns a compact report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from reelrank.llm.corpus import read_corpus
from reelrank.llm.decontamination import detect_contamination
from reelrank.llm.exact_dedup import find_exact_duplicates
from reelrank.llm.line_templates import drop_template_lines
from reelrank.llm.packing import split_into_pieces, pack
from reelrank.llm.phrase_index import PhraseIndex
from reelrank.llm.simhash import find_near_duplicates
from reelrank.llm.substring_dedup import remove_repeats
from reelrank.llm.token_store import TokenStore
from reelrank.llm.tokenization import TOKEN_ID_DTYPE, tokenize
from reelrank.llm.toxicity import ToxicityModel, train_toxicity
from reelrank.llm.url_filter import UrlRule, apply_url_rules, create_rule_table
from reelrank.llm.warc import WarcArchive
from reelrank.sources import files
from reelrank.sources.workspace import new_workspace_path

SEQUENCE_TOKENS = 4096

# Site-specific rules, which take precedence over the general patterns.
SITE_PRIORITY = 1
SITE_RULES = (
    UrlRule("org/", "allow", SITE_PRIORITY),
    UrlRule("example.org/es/", "block", SITE_PRIORITY),
    UrlRule("example.org/en/1", "block", SITE_PRIORITY),
    UrlRule("com/fr/", "allow", SITE_PRIORITY),
    UrlRule("com/de/", "block", SITE_PRIORITY),
)

# Page types that rarely contain useful training text.
GENERAL_RULES = (
    UrlRule("casino-*", "block"),
    UrlRule("*-casino.*", "block"),
    UrlRule("xxx", "block"),
    UrlRule("*/wp-admin/", "block"),
    UrlRule("*/wp-login.php", "block"),
    UrlRule("*/checkout/", "block"),
    UrlRule("*/*.exe$", "block"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, and report the site ``rule`` or general ``pattern`` that applied."""
    verdicts = apply_url_rules(
        read_corpus(spark, data_dir, "pages"),
        create_rule_table(spark, SITE_RULES + GENERAL_RULES),
    )
    site_rule = when(col("priority") == SITE_PRIORITY, col("pattern"))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out of training."""
    score = load_or_train_toxicity_model(spark, data_dir, model_dir).score("text")
    docs = read_corpus(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items it matches exactly or approximately."""
    index = PhraseIndex.build(read_corpus(spark, data_dir, "documents"))
    return detect_contamination(
        index, read_corpus(spark, data_dir, "benchmark"), window_words=10, slack=1
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's placement and token id checksum.

    If ``output_dir`` is set, the sequences and their tokens are written there as Parquet.
    """
    pieces = build_document_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_path
    )
    packing = pack(pieces if output_dir else pieces.drop("ids"), SEQUENCE_TOKENS)
    if output_dir:
        packing.sequences().write.parquet(output_dir)
    return packing.pieces.drop("ids")


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with boilerplate lines removed, and the number of dropped lines."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_template_lines(docs, dropped_col="dropped")
    return cleaned.select(
        "doc_id", "text", size("dropped").cast("long").alias("n_dropped_lines")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    archive = WarcArchive.write(
        read_corpus(spark, data_dir, "pages"),
        output_dir or new_workspace_path(spark, "warc"),
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the document with the largest id in each group."""
    return find_exact_duplicates(
        read_corpus(spark, data_dir, "documents"), keep="largest", ignore_case=True
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and return a digest of the remaining words."""
    cleaned = remove_repeats(read_corpus(spark, data_dir, "documents"), min_words=13)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each one's offset, length and checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    path = output_dir or new_workspace_path(spark, "tokens")
    tokens = TokenStore.write(
        docs, path, tokenizer_path or get_default_tokenizer_path(), end_id=2
    ).read()
    n_tokens = expr(f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    return tokens.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


JOBS = (
    url_verdicts,
    simhash_groups,
    toxicity_scores,
    benchmark_overlap,
    packed_pieces,
    texts_without_templates,
    archived_pages,
    exact_duplicate_groups,
    repeated_passage_removal,
    stored_tokens,
)


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def build_document_pieces(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize with EOS id 1 and split to fit a sequence, returning ``doc_id, piece, start, length, ids, ids_crc32``."""
    tokens = tokenize(docs, tokenizer_path or get_default_tokenizer_path(), end_id=1)
    return split_into_pieces(tokens, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_or_train_toxicity_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ToxicityModel:
    """Return a classifier trained on the documents in ``data_dir``, excluding held-out labels.

    The first call with a ``model_dir`` saves it there. Later calls load that model and need no labels.
    """

    def train() -> ToxicityModel:
        labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
        return train_toxicity(read_corpus(spark, data_dir, "documents"), labels)

    if model_dir is None:
        return train()
    saved_dir = files.write_once(
        spark,
        model_dir,
        lambda target_dir: train().save(spark, f"{target_dir}/model.json"),
    )
    return ToxicityModel.load(spark, f"{saved_dir}/model.json")
