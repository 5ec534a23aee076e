"""Tests for word tokenization, hashing, packet routing and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelflow.llm import arrays, packets
from panelflow.llm.components import connected_components
from panelflow.llm.words import Words
from panelflow.sources.tables import create_literal_df
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force


@given(st.lists(st.none() | st.text("abAZ9é漢 .\n\0_", max_size=40), min_size=1))
def test_words_match_regex_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.strings(np.arange(len(words.starts))).cast(pa.string())
    assert arrays.to_list_array(tokens, words.offsets).to_pylist() == list(
        map(brute_force.words_of, texts)
    )
    pairs = set(zip(tokens.to_pylist(), words.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(tokens.to_pylist())) == len(set(words.hashes().tolist()))
    )


@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_hashes_is_stable(keys):
    order = arrays.argsort_hashes(np.array(keys, np.int64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    hashes = np.array(values, np.uint64) << 32
    starts = range(len(values) - width + 1)
    expected = [
        start + int(np.argmin(values[start : start + width])) for start in starts
    ]
    assert arrays.sliding_argmin(hashes, width).tolist() == expected


@given(st.integers(1, 10**7), st.integers(2, 600))
def test_fan_out_is_bounded_for_each_shuffle(num_buckets, fan_out):
    strides = packets.Buckets(num_buckets, fan_out).strides
    spans = zip([num_buckets, *strides], strides, strict=False)
    assert strides[-1] == 1 and all(
        span <= (fan_out + 1) * stride for span, stride in spans
    )


@pytest.mark.parametrize("fan_out", [512, 3])
def test_routes_each_record_to_its_bucket_exactly_once(spark, fan_out):
    buckets = packets.Buckets(11, fan_out)

    def route_batches(batches):
        for batch_index, batch in enumerate(batches):
            yield buckets.send(
                batch, batch["id"].to_numpy() % 11, buckets.home(batch_index)
            )

    def unpack_bucket(bucket):
        ids = packets.unpack(bucket["packet"])["id"]
        return pa.record_batch({"id": ids, "route": [bucket["route"][0]] * len(ids)})

    packets_df = spark.range(0, 500, 1, 4).mapInArrow(
        route_batches, packets.PACKET_SCHEMA
    )
    routed_df = packets.map_buckets(
        packets_df, buckets, unpack_bucket, "id bigint, route int"
    )
    assert collect_sorted_rows(routed_df) == [(i, i % 11) for i in range(500)]


def test_connected_components_use_min_node_for_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, n) for n in range(100, 150)),
        (300, 300),
    ]
    roots_df = connected_components(
        create_literal_df(spark, edges * 2, "one bigint, other bigint")
    )
    star_rows = [(node, 100) for node in (*range(101, 150), 200)]
    assert (
        collect_sorted_rows(roots_df)
        == [(node, 0) for node in range(1, 24)] + star_rows
    )
