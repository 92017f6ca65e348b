"""Brute-force reference implementations of the corpus operators, over dicts mapping id to text."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import xxhash
from tokenizers import Tokenizer

from reelrank.llm.line_templates import WILDCARD, TemplateSettings


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            fingerprint = fingerprints[stack.pop()]
            neighbours = [
                node
                for node in fingerprints
                if node not in components
                and (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
            ]
            components.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return components


def compute_contamination(
    texts: dict, items: list[tuple], ngram_size: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            items_by_ngram[tuple(tokens[i : i + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    report = {}
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if item_ids := items_by_ngram.get(tuple(tokens[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_items |= item_ids
        report[doc_id] = len(tokens), len(matched_positions), sorted(matched_items)
    return report


def find_duplicate_word_positions(texts: dict, ngram_size: int) -> dict[int, set[int]]:
    first_seen, duplicate_positions = {}, {}
    for doc_id in sorted(texts):
        tokens, duplicate_positions[doc_id] = words(texts[doc_id]), set()
        for i in range(len(tokens) - ngram_size + 1):
            if (
                first_seen.setdefault(tuple(tokens[i : i + ngram_size]), doc_id)
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(i, i + ngram_size))
    return duplicate_positions


def remove_boilerplate_lines(
    texts: dict, settings: TemplateSettings
) -> dict[int, str | None]:
    def mask_line(line: str) -> tuple[str, ...]:
        return tuple(
            WILDCARD if re.search("[0-9]", token) else token for token in words(line)
        )

    def get_token_keys(tokens: tuple[str, ...]) -> list[tuple]:
        return [
            (len(tokens), tokens[: settings.leading_tokens], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    def extract_template(tokens: tuple[str, ...]) -> tuple[str, ...]:
        supports = [support[key] for key in get_token_keys(tokens)]
        top_supports = sorted(supports, reverse=True)[
            : math.ceil(round(settings.similarity * len(tokens), 9))
        ]
        return tuple(
            token if 2 * count > top_supports[-1] else WILDCARD
            for token, count in zip(tokens, supports)
        )

    def should_keep_line(doc_id: int, line: str) -> bool:
        template = extract_template(mask_line(line))
        is_boilerplate = len(
            docs_by_template[template]
        ) >= settings.min_documents and set(template) - {WILDCARD}
        return not is_boilerplate or (
            settings.keep_first and doc_id == min(docs_by_template[template])
        )

    masked_lines = {
        (doc_id, mask_line(line))
        for doc_id, text in texts.items()
        for line in (text or "").split("\n")
    }
    support = Counter(
        key for _, tokens in masked_lines for key in get_token_keys(tokens)
    )
    docs_by_template = defaultdict(set)
    for doc_id, tokens in masked_lines:
        docs_by_template[extract_template(tokens)].add(doc_id)
    return {
        doc_id: text
        and "\n".join(
            line for line in text.split("\n") if should_keep_line(doc_id, line)
        )
        for doc_id, text in texts.items()
    }


def encode_texts(
    texts: dict, tokenizer_path: str, eos_token_id: int
) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, eos_token_id]
        for doc_id, encoding in zip(texts, encodings)
    }
