"""Language identification by choosing the language whose dictionary compresses a text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from panelflow.functions.lookups import lookup
from panelflow.llm.batches import to_struct_array
from panelflow.llm.documents import apply_arrow_udf, valid_text, expand_struct
from panelflow.llm.words import FOLDED_BYTES, WORD_PATTERN

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_MAX_ENTRY_LENGTH = 64
_FRAME_BYTES = 8192
# Number of extra compressed bytes assumed to reduce a language's likelihood by a factor of e.
_BYTES_PER_LOG_ODDS = 2.0
_RESULT_SCHEMA = (
    "best_language string, confidence double, margin double, language string"
)


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content zstandard dictionary for each language."""

    dictionaries: dict[str, bytes]


def fit_languages(
    docs: DataFrame, sample_rows: int = 1000, dictionary_bytes: int = 2**16
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, sampling about `sample_rows` rows per language.

    Each dictionary holds the words with the highest document frequency in the sample, with the most
    frequent last, where matches are cheapest to encode. Rows with no language or no words are
    ignored, and texts are deduplicated. To bound the model size, raises ValueError if there are
    more than 1,000 languages.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & col("text").isNotNull())
    lang_counts = labelled_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel({})
    sample_key = pmod(
        xxhash64("doc_id", "text"), lookup(col("lang"), dict(lang_counts))
    )
    sample_df = labelled_df.filter(sample_key < sample_rows).select(
        "lang", valid_text().alias("text")
    )

    entry_pattern = f"{WORD_PATTERN.removesuffix('+')}{{1,{_MAX_ENTRY_LENGTH}}}"
    words = array_distinct(regexp_extract_all(lower("text"), lit(entry_pattern), 0))
    words_df = sample_df.distinct().select("lang", explode(words).alias("word"))
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word")
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(frequency_window)
    word_counts_df = (
        words_df.groupBy("lang", "word").count().withColumn("filled", cumulative_bytes)
    )
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    words_by_lang = word_counts_df.filter(col("filled") <= dictionary_bytes).groupBy(
        "lang"
    )
    rows = sorted(words_by_lang.agg(array_join(sorted_words, " ")).collect())
    # zstandard ignores dictionaries shorter than eight bytes.
    return LanguageModel(
        {lang: f" {content} ".encode().ljust(8) for lang, content in rows}
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Identify each row's language by compressing its full text with every dictionary.

    Text is lower-cased and stripped of punctuation first. Adds or replaces these columns:

    - `best_language`: the language with the smallest compressed size, with ties broken by name.
    - `confidence`: a score from 0 to 1 that increases with the bytes saved over other languages.
    - `margin`: the fraction of bytes saved over the runner-up, or 1 if there is only one language.
    - `language`: `best_language`, or ``und`` if the margin is below `min_margin`.

    Rows are classified independently. The result is ``und`` with confidence and margin 0 if the
    text is null or has no letters, or if the model has no languages.
    """
    classifier = _Classifier(model, min_margin)
    return expand_struct(
        docs, apply_arrow_udf(classifier.classify, _RESULT_SCHEMA, valid_text())
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_FRAME_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _Classifier:
    def __init__(self, model: LanguageModel, min_margin: float):
        self.dictionaries = dict(sorted(model.dictionaries.items()))
        self.min_margin = min_margin
        self.compressors = []

    def classify(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([UNDETERMINED, *self.dictionaries])
        best_indices, (confidence, margin) = np.zeros(len(texts), int), np.zeros(
            (2, len(texts))
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.dictionaries and has_letters.any():
            sizes = self._sizes(texts.filter(has_letters))
            best_indices[has_letters] = 1 + sizes.argmin(axis=0)
            sizes.sort(axis=0)
            confidence[has_letters] = 1 / np.exp(
                (sizes[0] - sizes) / _BYTES_PER_LOG_ODDS
            ).sum(axis=0)
            margin[has_letters] = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else 1
        return to_struct_array(
            best_language=labels.take(best_indices),
            confidence=confidence,
            margin=margin,
            language=labels.take(np.where(margin >= self.min_margin, best_indices, 0)),
        )

    def _sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per language and one column per text."""
        self.compressors = self.compressors or list(
            map(_build_compressor, self.dictionaries.values())
        )
        lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        normalised = [
            b" %b " % b" ".join(text.translate(FOLDED_BYTES).split())
            for text in lowercased
        ]
        return np.array(
            [
                [_compressed_size(compressor, text) for text in normalised]
                for compressor in self.compressors
            ]
        )


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    """Return the compressed size, using frames so the dictionary stays within the match window."""
    starts = range(0, len(text), _FRAME_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _FRAME_BYTES])) for start in starts
    )
