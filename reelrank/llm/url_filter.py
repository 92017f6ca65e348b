"""Allow or block URLs with pattern rules, using an inverted index to avoid a cross join.

Each rule is indexed by its literal token with the lowest frequency among the URLs. URLs are joined to the
index on their tokens, and only the candidate rules' regexes are evaluated. Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    struct,
    when,
    zeroifnull,
)

from reelrank.llm.corpus import ascii_lower, normalize_documents
from reelrank.llm.scratch import join_stored_lookup, fits_broadcast, materialize_table
from reelrank.sources.tables import create_literal_df

ACTIONS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Added to every URL's tokens as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""


class UrlRule(NamedTuple):
    """A ``pattern`` of the form ``host/path`` and the ``action`` for matching URLs.

    The host matches case-insensitively and includes subdomains. The path matches as a prefix.
    ``*`` matches any characters within the host or within the path, and a trailing ``$`` anchors the path's end.
    """

    pattern: str
    action: str
    priority: int = 0


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. For long lists, prefer reading files with the same schema."""
    return create_literal_df(
        spark,
        [rule._asdict() for rule in rules],
        "pattern string, action string, priority int",
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return ``page_id, host, path, pattern, priority, verdict`` for every page.

    Matching rules are ranked by highest priority, then longest pattern, then ``block`` over ``allow``, then
    lexicographically greatest pattern. If none matches, ``pattern`` is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rules with a null
    pattern or an unknown action are ignored, and a null priority is treated as 0. Pages with a null id are
    dropped, and the rest are deduplicated by id.
    """
    if default not in ACTIONS:
        raise ValueError(f"default must be one of {ACTIONS}.")
    urls = normalize_documents(pages, id_col, url_col).select(
        col("doc_id").alias("page_id"),
        ascii_lower(regexp_extract("text", _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract("text", _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    matches = find_candidate_rules(urls, rules).filter(
        regexp_like("address", col("expression"))
    )
    precedence = struct(
        "priority", length("pattern").alias("length"), "action", "pattern"
    )
    top_rules = matches.groupBy("page_id").agg(F.max(precedence).alias("rule"))
    verdict = coalesce("rule.action", lit(default)).alias("verdict")
    return urls.join(top_rules, "page_id", "left").select(
        *urls.columns, "rule.pattern", "rule.priority", verdict
    )


def find_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``page_id, host, path`` row to the rules whose least frequent token it contains."""
    addresses = urls.select("page_id", concat("host", "path").alias("address")).filter(
        col("address") != ""
    )
    tokens = array_union(
        split(ascii_lower("address"), "[^a-z0-9]+"), array(lit(_MATCH_ALL_TOKEN))
    )
    url_tokens = addresses.withColumn("token", explode(tokens))

    compiled = _compile_rules(rules)
    can_broadcast = fits_broadcast(compiled, 96 + 3 * octet_length("expression"))
    matched_tokens = join_stored_lookup(
        url_tokens.select("token"),
        compiled.select("token").distinct(),
        "token",
        "left_semi",
        can_broadcast,
    )
    rules_with_counts = join_stored_lookup(
        compiled,
        matched_tokens.groupBy("token").count(),
        "token",
        "left",
        can_broadcast,
    )
    frequency_key = struct(zeroifnull("count"), "token")
    rule_index = rules_with_counts.groupBy(
        "pattern", "action", "priority", "expression"
    ).agg(min_by("token", frequency_key).alias("token"))
    return join_stored_lookup(
        url_tokens,
        materialize_table(rule_index, "rule-index"),
        "token",
        small=can_broadcast,
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and literal ``token``, with the rule's regex in ``expression``."""
    rules = rules.filter(isnotnull("pattern") & col("action").isin(*ACTIONS))
    body = regexp_replace("pattern", r"\$\z", "")
    host = ascii_lower(regexp_extract(body, "^[^/]*", 0))
    path = regexp_replace(body, "^[^/]*", "")
    is_anchored = col("pattern").endswith("$")
    suffix = when(is_anchored, r"\z").when(path == "", r"(?:/|\z)").otherwise("")
    expression = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path, ".*"),
        suffix,
    )

    # Skip tokens next to a wildcard or the unanchored end of the path, as they may match only part of a URL token.
    glob_pattern = concat(
        host, ascii_lower(path), when(is_anchored | (path == ""), "").otherwise("*")
    )
    literal_tokens = F.filter(
        split(glob_pattern, "[^a-z0-9*]+"), lambda token: token.rlike("^[a-z0-9]+$")
    )
    priority = zeroifnull("priority").cast("int").alias("priority")
    token = explode_outer(literal_tokens).alias("token")
    return rules.select(
        "pattern", "action", priority, expression.alias("expression"), token
    ).fillna(_MATCH_ALL_TOKEN, "token")


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    return regexp_replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard
    )
