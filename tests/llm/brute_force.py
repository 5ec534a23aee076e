"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
from itertools import combinations
from pathlib import Path

import tiktoken

from panelflow.llm.bpe import SPLIT_PATTERN
from panelflow.llm.queries import resolve_tokenizer_path


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowered)


def word_ngrams(text, ngram_size):
    words = words_of(text)
    starts = range(max(len(words) - ngram_size + 1, bool(words)))
    return {tuple(words[start : start + ngram_size]) for start in starts}


def contamination(text, items, ngram_size=10):
    """Return the word count, contaminated word positions and matching benchmark item ids."""
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngrams = word_ngrams(item_text, ngram_size)
        for length in {len(ngram) for ngram in ngrams}:
            for start in range(len(words)):
                if tuple(words[start : start + length]) in ngrams:
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def remove_duplicate_substrings(rows, length=50):
    """Yield (doc_id, removed spans, retained bytes) for each row."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in docs if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_id_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in docs:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[text[start : start + length]] < doc_id:
                mask[start : start + length] = b"\1" * length
        retained = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        yield doc_id, [match.span() for match in re.finditer(b"\1+", mask)], retained


def cluster_by_jaccard(rows, ngram_size=5, threshold=0.8):
    """Yield (doc_id, minimum id in its cluster, number of similar rows) for each row."""
    ngrams = [word_ngrams(text, ngram_size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(ngrams[i] & ngrams[j])
        if (
            overlap
            and overlap / (len(ngrams[i]) + len(ngrams[j]) - overlap) >= threshold
        ):
            degrees[i] += 1
            degrees[j] += 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    for (doc_id, _), members, degree in zip(rows, clusters, degrees, strict=True):
        yield doc_id, min(
            {rows[member][0] for member in members} - {None}, default=None
        ), degree


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def tiktoken_encoding():
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
