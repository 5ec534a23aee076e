"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

Abusive text often names its targets, so a naive classifier learns that identity terms are toxic.
To counter this, identity terms in labelled sentences are swapped for others in the same category,
and any change in the logit is penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression. Binary features indicate that a word or prefix occurs at least
once, twice or four times, or that it repeats and makes up at least 1% of the words. Weights are
non-negative, so harmless words cannot outweigh an insult.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    log,
    lower,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from panelflow.functions.lookups import nested_literal
from panelflow.llm import arrays, training
from panelflow.llm.batches import coalesce_batches, split_text_batches
from panelflow.llm.documents import apply_arrow_udf, stored, valid_text
from panelflow.llm.words import Words

# Identity terms by category. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy", "female", "male", "transgender", "nonbinary"),
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "indian",
        "chinese",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

_PREFIX_BYTES = range(4, 9)
# Term frequency thresholds, one per feature: (minimum count, minimum fraction of the text's words).
_LEVELS = ((1, 0), (2, 0), (4, 0), (2, 0.01))
_SENTENCE_END = r"[.!?\n]+"
_COUNT_BATCH_BYTES = 16 * 2**20
_PREFILTER_BITS = 18
# Minimum log-likelihood ratio of a candidate feature's association with label 1.
_MIN_FEATURE_SCORE = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hashes in ascending order and their log-odds weights."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        indices, offsets = arrays.flatten_lists(
            _find_feature_indices(self.features, texts)
        )
        weight_sums = np.bincount(
            arrays.parent_indices(offsets), self.weights[indices], len(texts)
        )
        return pa.array(training.sigmoid(self.intercept + weight_sums))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_rows: int = 20_000,
    max_features: int = 2000,
    lasso: float = 0.003,
    ridge: float = 0.005,
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the full text of at most `sample_rows` documents labelled 0 or 1 in `labels`.

    Spark counts all features and selects the `max_features` most associated with label 1. Only each
    text's feature indices are collected to the driver. For each sentence with an identity term, the
    loss adds `pairing` times the mean squared logit difference across its counterfactuals.

    The loss also includes an adaptive elastic net (Zou and Zhang, 2009). The `lasso` term scales
    with the square root of the sample size and a per-feature penalty factor. The `ridge` term
    spreads weight across insults that always co-occur in the sample, so each also counts alone.

    Without labels the model scores 0.5, and with a single class it has no features. See
    `training.sample_labelled_documents` for how duplicate ids are handled.
    """
    sample = training.sample_labelled_documents(docs, labels, label, sample_rows)
    sample = stored(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    features, penalty_factors = _select_features(sample, max_features)
    table = (
        sample.select("doc_id", "label", _feature_indices_column(features, "text"))
        .toArrow()
        .sort_by("doc_id")
    )
    indices, offsets = arrays.flatten_lists(table["text"].combine_chunks())
    rows, feature_offsets = arrays.distinct_per_row(
        indices, arrays.parent_indices(offsets), len(features)
    )
    pairing_matrix = _logit_pairing_matrix(
        generate_counterfactuals(sample, identity_terms), features
    )
    intercept, weights = training.fit_lasso_logistic(
        np.split(rows, feature_offsets)[1:-1],
        table["label"].to_numpy(),
        lasso * np.sqrt(len(table)) * penalty_factors,
        coupling=2 * pairing * pairing_matrix + ridge * np.eye(len(features)),
        least_weight=0,
    )
    return ToxicityModel(intercept, features[weights > 0], weights[weights > 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `toxicity_score` column, the predicted probability of label 1.

    Each row is scored independently on its full text. Null and empty texts get the lowest score.
    """
    return docs.withColumn(
        "toxicity_score", apply_arrow_udf(model.scores, "double", valid_text())
    )


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each lower-cased `sentence` containing an identity term with its `swapped` versions.

    The n-th version rotates every term n positions within its category. The `share` weights of a
    sentence sum to 1.
    """
    num_versions = max(max(map(len, identity_terms), default=0) - 1, 1)
    replacements = {
        term: [
            category[(index + shift) % len(category)]
            for shift in range(1, num_versions + 1)
        ]
        for category in identity_terms
        for index, term in enumerate(category)
    }
    replacement_map = nested_literal(replacements, "map<string, array<string>>")

    def swap_term(token: Column) -> Column:
        return coalesce(try_element_at(replacement_map, token)[col("version")], token)

    sentences = docs.select(
        explode(split(lower("text"), _SENTENCE_END)).alias("sentence")
    )
    tokens = split("sentence", r"(?U)\b")
    swapped = array_join(transform(tokens, swap_term), "").alias("swapped")
    return (
        sentences.filter(exists(tokens, lambda token: token.isin(*replacements)))
        .withColumn("version", explode(sequence(lit(0), lit(num_versions - 1))))
        .select("sentence", swapped, lit(1 / num_versions).alias("share"))
    )


def _logit_pairing_matrix(pairs: DataFrame, features: np.ndarray) -> np.ndarray:
    """Build M such that w @ M @ w is the sum of squared logit differences, weighted by `share`."""

    def signed_difference(left_col: str, right_col: str, sign: int) -> Column:
        return transform(
            array_except(left_col, right_col),
            lambda index: struct(index.alias("number"), lit(sign).alias("sign")),
        )

    pair_features = pairs.select(
        "share",
        _feature_indices_column(features, "sentence"),
        _feature_indices_column(features, "swapped"),
    )
    diffs = concat(
        signed_difference("sentence", "swapped", 1),
        signed_difference("swapped", "sentence", -1),
    )
    products = pair_features.withColumn("row", explode(diffs)).withColumn(
        "column", explode(diffs)
    )
    cells = products.groupBy(
        col("row.number").alias("i"), col("column.number").alias("j")
    )
    sums = cells.agg(
        F.sum(col("share") * col("row.sign") * col("column.sign"))
    ).toArrow()
    matrix = np.zeros((len(features), len(features)))
    matrix[sums[0].to_numpy(), sums[1].to_numpy()] = sums[2].to_numpy()
    return matrix


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by log-likelihood ratio, sorted by hash, and their penalty factors.

    A factor grows with the feature's count of non-toxic texts and shrinks with its score.
    """
    num_texts, num_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not num_toxic or num_toxic == num_texts:
        return np.zeros(0, np.int64), np.zeros(0)
    counts = sample.mapInArrow(
        _count_features, "feature bigint, texts bigint, toxic double"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("texts").alias("n"), F.sum("toxic").alias("k")
    )
    n, k = col("n"), col("k")

    def log_likelihood(positives: Column, total: Column) -> Column:
        class_counts = (positives, total - positives)
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0)
            for count in class_counts
        )

    score = log_likelihood(k, n) + log_likelihood(num_toxic - k, num_texts - n)
    score -= log_likelihood(lit(num_toxic), lit(num_texts))
    candidates = totals.filter(
        (k * num_texts > n * num_toxic) & (score >= _MIN_FEATURE_SCORE)
    )
    top_features = candidates.orderBy(score.desc(), "feature").limit(max_features)
    penalty_factor = (1 + n - k) * _MIN_FEATURE_SCORE / score
    table = (
        top_features.select("feature", penalty_factor.alias("doubt"))
        .toArrow()
        .sort_by("feature")
    )
    return table["feature"].to_numpy(), table["doubt"].to_numpy()


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_labelled_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, features = _extract_features(*_hash_terms(batch["text"]))
        return pa.record_batch(
            {"feature": features, "label": batch["label"].take(rows)}
        )

    for batch in coalesce_batches(
        map(extract_labelled_features, split_text_batches(batches)), _COUNT_BATCH_BYTES
    ):
        encoded = batch["feature"].dictionary_encode()
        text_counts = np.bincount(encoded.indices)
        toxic_counts = np.bincount(encoded.indices, batch["label"])
        yield pa.record_batch(
            {"feature": encoded.dictionary, "texts": text_counts, "toxic": toxic_counts}
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and prefix, and each text's word count.

    The low three bits of each hash are cleared to make room for the frequency level.
    """
    words = Words.of(pc.utf8_lower(texts))
    word_rows = arrays.parent_indices(words.offsets)
    leading_bytes = arrays.uint64_windows(words.data)[words.starts]
    rows, hashes = [word_rows], [words.hashes()]
    for prefix_length in _PREFIX_BYTES:
        longer_words = np.flatnonzero(words.lengths > prefix_length)
        rows.append(word_rows[longer_words])
        hashes.append(
            arrays.mix64(~(leading_bytes[longer_words] << (64 - 8 * prefix_length)))
        )
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64) & ~7,
        words.counts,
    )


def _extract_features(
    rows: np.ndarray, terms: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct (row, feature) pairs, one per frequency level a term reaches in that row."""
    pair_keys = terms + arrays.mix64(rows.view(np.uint64)).view(np.int64)
    order = np.argsort(pair_keys)
    run_offsets = arrays.run_offsets(pair_keys[order])
    first_indices = order[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    fractions = counts / word_counts[rows[first_indices]]
    indices_by_level = [
        first_indices[(counts >= min_count) & (fractions >= min_fraction)]
        for min_count, min_fraction in _LEVELS
    ]
    features = [
        terms[indices] | level for level, indices in enumerate(indices_by_level)
    ]
    return rows[np.concatenate(indices_by_level)], np.concatenate(features)


def _find_feature_indices(vocabulary: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return each text's features as indices into `vocabulary`, the sorted feature hashes."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    rows, terms, word_counts = _hash_terms(texts)
    is_candidate = prefilter[terms >> (64 - _PREFILTER_BITS)]
    rows, features = _extract_features(
        rows[is_candidate], terms[is_candidate], word_counts
    )
    indices = np.searchsorted(vocabulary, features)
    found = np.searchsorted(vocabulary, features, "right") > indices
    return arrays.to_list_array(
        *arrays.distinct_per_row(rows[found], indices[found], len(texts))
    )


def _feature_indices_column(vocabulary: np.ndarray, text_col: str) -> Column:
    return apply_arrow_udf(
        lambda texts: _find_feature_indices(vocabulary, texts),
        "array<int>",
        col(text_col),
    ).alias(text_col)
