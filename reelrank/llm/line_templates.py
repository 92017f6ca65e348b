"""Drop boilerplate lines that recur across documents, even if a name, date or number in them changes.

Lines are parsed by a tree of fixed depth, as log lines are in Drain (He et al., 2017): first by their
number of tokens, then by their leading tokens. Within a leaf, the fields that vary are replaced by a
wildcard, which gives each line's template. Drain finds those fields by comparing lines one after
another. Here they are found by counting, so the result does not depend on the order of the lines and
a leaf of any size is never brought into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from reelrank.llm.corpus import normalize_documents, normalize_documents_with_rows
from reelrank.llm.scratch import join_stored_lookup, fits_broadcast, materialize_table
from reelrank.operators.joins import join_lookup

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateSettings:
    """What counts as a recurring template.

    A line's leaf is its number of tokens and its first ``leading_tokens``. A token with a digit is always
    a wildcard. A field is a token at its position, and its support is the number of the leaf's lines that
    have it, where equal lines count once per document. A line's level is the support that at least the
    share ``similarity`` of its fields reach. Fields with at most half that support are variable.

    A template recurs if it is in at least ``min_documents`` documents and has a token besides wildcards.
    With ``keep_first`` its lines stay in the document with the smallest id, so that a text which was
    copied many times is not lost altogether.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 10
    keep_first: bool = False

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "Need leading_tokens >= 0, 0 < similarity <= 1 and min_documents >= 2."
            )


def find_template_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """``doc_id, line_no, template, n_documents`` for every line to drop. Lines end at line feeds and count from 0."""
    return _find_template_lines(normalize_documents(docs, id_col, text_col), settings)


def drop_template_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: TemplateSettings = TemplateSettings(),
    dropped_col: str | None = None,
    length_col: str | None = None,
) -> DataFrame:
    """Every document with all of its columns, and with the ``template_lines`` taken out of its text.

    The other lines stay byte for byte, blank ones too. A null text stays null, and a text that loses every
    line is empty. ``dropped_col`` names a column, new or replaced, for the numbers of the dropped lines,
    and ``length_col`` one with the text's length in characters, to bring up to date where lines were dropped.
    Rows without an id are left out, and rows that share an id are one document.
    """
    rows = normalize_documents_with_rows(docs, id_col, text_col)
    dropped = _find_template_lines(rows.select("doc_id", "text"), settings).groupBy(
        "doc_id"
    )
    dropped = materialize_table(
        dropped.agg(sort_array(collect_list("line_no")).alias("dropped")),
        "dropped-lines",
    )
    marked = join_stored_lookup(
        rows,
        dropped,
        "doc_id",
        "left",
        fits_broadcast(dropped, 64 + 4 * size("dropped")),
    )

    original = col("row").getField(text_col).cast("string")
    marked = marked.withColumn(
        "lines", when(isnotnull("dropped"), split(original, "\n"))
    )
    kept_numbers = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept = array_join(
        transform(kept_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    row = col("row").withField(
        f"`{text_col}`", when(isnull("dropped"), original).otherwise(kept)
    )
    if length_col:
        length = when(isnull("dropped"), col("row").getField(length_col)).otherwise(
            F.length(kept)
        )
        row = row.withField(f"`{length_col}`", length)
    if dropped_col:
        row = row.withField(f"`{dropped_col}`", coalesce("dropped", array()))
    return marked.select(row.alias("row")).select("row.*")


def _find_template_lines(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # As the output of a generator, the line is tidied once, not again in every filter that uses it.
    lines = lines.withColumn("line", explode(array(_normalize_whitespace(col("line")))))
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    leading = _mask_digit_tokens(substring_index("line", " ", settings.leading_tokens))
    lines = lines.filter(col("line") != "").withColumn(
        "leaf", xxhash64(n_spaces, leading)
    )

    # No template of a leaf can be in more documents than the leaf has lines, which rules most prose out.
    busy = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= settings.min_documents)
        .select("leaf")
    )
    suspects = join_stored_lookup(
        lines, materialize_table(busy, "busy-leaves"), "leaf", "left_semi"
    )
    suspects = materialize_table(
        suspects.withColumn("shape", _mask_digit_tokens(col("line"))).drop("line"),
        "suspect-lines",
    )

    shapes = suspects.groupBy("leaf", "shape").agg(
        count_distinct("doc_id").alias("weight")
    )
    shapes = materialize_table(
        shapes.withColumn("shape_id", monotonically_increasing_id()), "line-shapes"
    )
    templates = _infer_templates(shapes, settings.similarity)
    parsed = materialize_table(
        join_lookup(suspects, templates, "shape").select(
            "doc_id", "line_no", "template"
        ),
        "parsed-lines",
    )

    spread = parsed.groupBy("template").agg(
        count_distinct("doc_id").alias("n_documents"), F.min("doc_id").alias("first_id")
    )
    recurring = join_lookup(
        parsed, spread.filter(col("n_documents") >= settings.min_documents), "template"
    )
    if settings.keep_first:
        recurring = recurring.filter(col("doc_id") != col("first_id"))
    return recurring.drop("first_id")


def _normalize_whitespace(line: Column) -> Column:
    """The tokens between ASCII white space, joined by one space. Most lines are so already and skip the regex."""
    is_untidy = reduce(or_, map(line.contains, ("  ", "\t", "\r", "\x0b", "\x0c")))
    return trim(when(is_untidy, regexp_replace(line, r"\s+", " ")).otherwise(line))


def _mask_digit_tokens(tokens: Column) -> Column:
    """Single-spaced tokens with a wildcard for each that has a digit."""
    return regexp_replace(tokens, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def _infer_templates(shapes: DataFrame, similarity: float) -> DataFrame:
    """``shape, template`` for the distinct masked lines, but for those that leave nothing besides wildcards."""
    fields = shapes.select(
        "shape_id",
        "leaf",
        "weight",
        posexplode(split("shape", " ")).alias("position", "token"),
    )
    fields = fields.select(
        "shape_id",
        "position",
        "weight",
        xxhash64("leaf", "position", "token").alias("field"),
    )
    supports = fields.groupBy("field").agg(F.sum("weight").alias("support"))
    in_order = sort_array(collect_list(struct("position", "support"))).getField(
        "support"
    )
    profiles = (
        join_lookup(fields, supports, "field")
        .groupBy("shape_id")
        .agg(in_order.alias("supports"))
    )

    rank = ceil(F.round(size("supports") * similarity, 9)).cast("int")
    profiles = profiles.withColumn(
        "level", explode(F.slice(sort_array("supports", asc=False), rank, 1))
    )
    tokens = zip_with(
        split("shape", " "),
        "supports",
        lambda token, support: when(2 * support > col("level"), token).otherwise(
            WILDCARD
        ),
    )
    templates = shapes.join(profiles, "shape_id").select(
        "shape", tokens.alias("tokens")
    )
    templates = templates.filter(exists("tokens", lambda token: token != WILDCARD))
    return templates.select("shape", array_join("tokens", " ").alias("template"))
