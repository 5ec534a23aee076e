"""Tests that sketch filtering prunes only spurious matches. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelflow.llm import alignment, fuzzy_passages, sketches
from panelflow.llm.alignment import Anchor
from tests.llm.corpus import make_text, words

SKETCHES = st.lists(st.integers(0, 2), max_size=30).map(bytes)


def get_shared_extents(ngram_size, pairs):
    columns = (pa.array(column, pa.binary()) for column in zip(*pairs, strict=True))
    return sketches.shared_extents(ngram_size, *columns).to_pylist()


def test_sketch_has_one_byte_per_word_and_marks_word_offsets():
    texts = [None, "?!", f" ({make_text(1, 33)})", make_text(1, 33).replace("k", "K")]
    null, blank, first, second = sketches.sketch(pa.array(texts)).to_pylist()
    assert null == blank == {"sketch": b"", "marks": []}
    assert first["sketch"] == second["sketch"] and len(first["sketch"]) == 33
    marked_words = [
        texts[2].encode()[offset:-1].decode().split()[0] for offset in first["marks"]
    ]
    assert marked_words == words(1, 33)[:: sketches.WORDS_PER_MARK]


@given(
    st.lists(st.tuples(SKETCHES, SKETCHES), min_size=1, max_size=5), st.integers(1, 6)
)
def test_extent_covers_all_shared_ngrams(pairs, size):
    for (left, right), extent in zip(
        pairs, get_shared_extents(size, pairs), strict=True
    ):
        match_starts = [
            i for i in range(len(left) - size + 1) if left[i : i + size] in right
        ]
        assert not match_starts or extent >= match_starts[-1] + size - match_starts[0]


@pytest.mark.parametrize(
    "limits", [(50, 0.8), (50, 0.75), (30, 0.6), (12, 0.8), (50, 0.87)]
)
def test_chain_pruning_has_no_false_negatives(limits):
    cutter = fuzzy_passages._Cutter(*limits, 32)
    rng = random.Random(1)
    num_pruned = 0
    anchor = Anchor(cutter.margin, cutter.margin, cutter.seed_words)
    for _ in range(300):
        source, keep_prob = (
            rng.choices(range(256), k=anchor.stop + cutter.margin),
            rng.random(),
        )
        text = [
            word if rng.random() < keep_prob else rng.randrange(256) for word in source
        ]
        text[anchor.start : anchor.stop] = source[anchor.start : anchor.stop]
        if (
            get_shared_extents(anchor.length, [(bytes(source), bytes(text))])[0]
            < cutter.least_extent
        ):
            num_pruned += 1
            (match,) = alignment.align([anchor], text, source, *cutter)
            assert match.stop - match.start < 8
    assert 0 < num_pruned < 300
