"""Tests for chaining and alignment against brute force, and for fuzzy passage deduplication."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelflow.llm import alignment, fuzzy_passages, queries
from panelflow.llm.alignment import Anchor
from panelflow.llm.fuzzy_passages import remove_repeated_passages
from panelflow.runtime import get_shared_folder
from panelflow.sources.folders import Folder
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    replace_every_nth_word,
    make_numbered_docs,
    make_text,
    words,
)

ANCHORS = st.builds(Anchor, st.integers(0, 60), st.integers(0, 60), st.integers(1, 12))
SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(ANCHORS, max_size=25).map(sorted))
def test_chain_scores_match_brute_force(anchors):
    best_scores = []
    for anchor in anchors:
        gains = [
            score
            - (anchor.start - prev.stop + anchor.source_start - prev.source_stop) / 4
            for prev, score in zip(anchors, best_scores, strict=False)
            if prev.stop <= anchor.start and prev.source_stop <= anchor.source_start
        ]
        best_scores.append(anchor.length + max([0, *gains]))
    assert alignment.score_chains(anchors)[0] == best_scores
    assert (
        sorted(anchor for chain in alignment.build_chains(anchors) for anchor in chain)
        == anchors
    )


@given(SEQUENCES, SEQUENCES)
def test_wavefront_edit_distance_matches_brute_force(left, right):
    assert alignment.edit_distance(left, right) == brute_force.edit_distance(
        left, right
    )


def test_removes_injected_passages_from_later_documents_only(spark):
    passage = words("passage", 120)
    passage_text = " ".join(passage)
    variants = {
        "first": (passage_text, 0),
        "exact": (passage_text, 120),
        "restyled": (", ".join(passage).replace("k", "K"), 120),
        "changed": (replace_every_nth_word(passage_text, every=19), 120),
        "gapped": (
            " ".join(passage[:40] + words("new", 6) + passage[40:80] + passage[83:]),
            123,
        ),
        "just long enough": (" ".join(passage[30:80]), 50),
        "too short": (" ".join(passage[30:79]), 0),
        "too different": (replace_every_nth_word(passage_text, every=3), 0),
        "far apart": (
            " ".join(passage[:40] + words("between", 60) + passage[40:80]),
            0,
        ),
    }
    contexts = [
        (make_text(f"before {name}", 30), make_text(f"after {name}", 30))
        for name in variants
    ]
    cases = list(zip(contexts, variants.values(), strict=True))
    texts = [f"{prefix}. {text}. {suffix}" for (prefix, suffix), (text, _) in cases]
    rows = (
        remove_repeated_passages(make_numbered_docs(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    for row, text, ((prefix, suffix), (_, num_removed)) in zip(
        rows, texts, cases, strict=True
    ):
        assert row.n_removed == num_removed
        assert row.text == (f"{prefix}. {suffix}" if num_removed else text)
        assert [span[:3] for span in row.passages] == [
            (30, 30 + num_removed, 0)
        ] * bool(num_removed)
    assert rows[3].passages[0].identity == pytest.approx(114 / 120)


@pytest.mark.parametrize(("min_identity", "steps"), [(0.8, (5, 7, 10)), (0.75, (4,))])
def test_removes_passages_with_evenly_spaced_edits(spark, min_identity, steps):
    texts, expected = [], []
    for step, min_size, _ in product(steps, (50, 60, 100), range(5)):
        size = min_size + (min_size % step == 0)
        passage = make_text(f"passage {len(texts)}", size)
        texts += [
            passage,
            f"{make_text(len(texts), 20)} {replace_every_nth_word(passage, step)}",
        ]
        expected += [0, size]
    deduped_df = remove_repeated_passages(
        make_numbered_docs(spark, texts), min_identity=min_identity
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == sort_rows(
        enumerate(expected)
    )


def test_single_anchor_extends_across_consecutive_edits():
    source = words("passage", 50)
    edited = source[:20] + words("burst", 10) + source[30:]
    assert list(alignment.align([Anchor(0, 0, 4)], edited, source, 50, 0.8, 32)) == [
        (0, 50, 10)
    ]


def test_detects_passage_whose_fragments_appear_in_earlier_documents(spark):
    passage = words("passage", 70)
    texts = [" ".join(part) for part in (passage[:45], passage[25:], passage, passage)]
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 70),
        (3, 70),
    ]


def test_removes_exact_duplicates_regardless_of_where_seeds_first_occur(spark):
    cases = [
        (80, [(0, 40), (40, 80)]),
        (80, [(0, 40), (40, 80), (37, 43)]),
        (50, [(0, 49)]),
        (50, [(0, 49), (46, 50)]),
        (60, [(start, start + 4) for start in range(57)]),
    ]
    texts, expected = [], []
    for (size, earlier_spans), _ in product(cases, range(10)):
        passage = words(f"passage {len(texts)}", size)
        texts += [
            " ".join(passage[start:stop])
            for start, stop in [*earlier_spans, *[(0, size)] * 3]
        ]
        expected += [0] * (len(earlier_spans) + 1) + [size] * 2
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == sort_rows(
        enumerate(expected)
    )


def test_retains_frequent_passage_in_first_document_only(spark):
    texts = [SHARED_TEXT] + [
        SHARED_TEXT,
        replace_every_nth_word(SHARED_TEXT, every=9),
    ] * 300
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == sort_rows(
        enumerate([0] + [70] * 600)
    )


def test_removes_periodic_run_only_if_earlier_run_meets_min_length(spark):
    texts = [
        f"{make_text(n, 20)} {'la di ' * repeats}"
        for n, repeats in enumerate((10, 40, 30, 100))
    ]
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 60),
        (3, 200),
    ]


def test_min_length_periodic_run_matches_longer_runs_at_any_seed_position(spark):
    texts = []
    for i in range(60):
        repeat_unit = [f"{word}{i}" for word in words(i, 1 + i % 3)]
        for size in (49 + i % 2, 300):
            prefix = make_text(f"before {len(texts)}", 20)
            suffix = make_text(f"after {len(texts)}", 20)
            texts.append(" ".join([prefix, *(repeat_unit * size)[:size], suffix]))
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    removed_counts = [
        count for _, count in collect_sorted_rows(deduped_df, "doc_id", "n_removed")
    ]
    assert set(removed_counts[::2]) == {0}
    assert max(removed_counts[1::4]) < 60 and min(removed_counts[3::4]) >= 298


def test_removes_nested_duplicate_passages(spark):
    outer = words("host", 600)
    inner = words("guest", 80)
    texts = [
        " ".join(part) for part in (outer, inner, outer[:300] + inner + outer[300:])
    ]
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 680),
    ]


def test_multiple_passes_give_same_result_and_clean_up_temp_files(
    spark, two_hops, monkeypatch
):
    monkeypatch.setattr(
        "panelflow.llm.fuzzy_passages._pass_count", lambda *_: 2, raising=False
    )
    scratch_dir = Folder(spark, get_shared_folder(spark))
    names_before = scratch_dir.names()
    texts = [SHARED_TEXT] + [
        SHARED_TEXT,
        replace_every_nth_word(SHARED_TEXT, every=9),
    ] * 300
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == sort_rows(
        enumerate([0] + [70] * 600)
    )
    assert len(scratch_dir.names()) == len(names_before) + 1


def test_does_not_fetch_excerpts_for_spurious_matches(spark, monkeypatch):
    sources = [words(f"source {i}", 200) for i in range(40)]
    mixed_text = " ".join(
        " ".join([*source[100:104], f"x{n}"]) for n, source in enumerate(sources)
    )
    texts = [
        *map(" ".join, sources),
        mixed_text,
        replace_every_nth_word(" ".join(sources[0][:61]), every=5),
    ]
    original_with_excerpts = fuzzy_passages._with_excerpts
    fetched_pairs = set()

    def spy_with_excerpts(chains, texts):
        fetched_pairs.update(collect_sorted_rows(chains, "doc_id", "source_id"))
        return original_with_excerpts(chains, texts)

    monkeypatch.setattr(fuzzy_passages, "_with_excerpts", spy_with_excerpts)
    deduped_df = remove_repeated_passages(make_numbered_docs(spark, texts))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == sort_rows(
        enumerate([0] * 41 + [61])
    )
    assert fetched_pairs == {(41, 0)}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    changed_texts = {
        7: "",
        8: dict(EDGE_CASE_ROWS)[8].removesuffix(SHARED_TEXT),
        11: "",
        2**63 - 1: "12345",
    }
    expected = [
        (doc_id, changed_texts.get(doc_id, text), "own")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    deduped_df = remove_repeated_passages(odd_docs)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == sort_rows(
        expected
    )
    assert remove_repeated_passages(no_docs).isEmpty()


def test_query_removes_long_duplicates_and_preserves_unique_text(
    spark, small_tables, sample_rows
):
    deduped_texts = dict(
        collect_sorted_rows(
            queries.repeated_passages(spark, small_tables), "doc_id", "text"
        )
    )
    seen_50grams, seen_5grams = set(), set()
    for doc_id, text in sorted(sample_rows):
        assert seen_50grams.isdisjoint(
            brute_force.word_ngrams(deduped_texts[doc_id], 50)
        )
        doc_words = brute_force.words_of(text)
        num_seen = sum(
            tuple(doc_words[i : i + 5]) in seen_5grams for i in range(len(doc_words))
        )
        assert deduped_texts[doc_id] == text or num_seen >= 20
        seen_50grams |= {
            ngram for ngram in brute_force.word_ngrams(text, 50) if len(ngram) == 50
        }
        seen_5grams |= brute_force.word_ngrams(text, 5)
    assert deduped_texts != dict(sample_rows)
