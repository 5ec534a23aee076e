"""Predefined queries over a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Each query applies one operator to the full texts and returns one row per document. The classifiers
hold out a fixed fraction of the documents from training so that their accuracy can be evaluated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
)

from panelflow.llm import bpe, token_files
from panelflow.llm.decontamination import find_contamination
from panelflow.llm.exact_substrings import remove_repeated_bytes
from panelflow.llm.fuzzy_passages import remove_repeated_passages
from panelflow.llm.language import fit_languages, identify_language
from panelflow.llm.near_duplicates import jaccard_classes
from panelflow.llm.quality import fit_quality, score_quality
from panelflow.llm.toxicity import fit_toxicity, score_toxicity
from panelflow.runtime import get_shared_folder, repartition_if_small
from panelflow.sources.folders import Folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve `filename` in `tokenizer_dir`, falling back to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return the text and removed passages."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_words", "n_removed", "passages")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as `rejected`."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    return identify_language(docs, fit_languages(docs.filter("NOT held_out"))).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") != col("best_language")).alias("rejected"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_path = Folder(spark, get_shared_folder(spark)).temporary_child().path
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer_path
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        _array_size("ids").alias("n_tokens"),
        col("checksum").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled as good quality."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_quality(docs, model), "quality_score", held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled as toxic."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(docs, model), "toxicity_score", held_out, TOXICITY_THRESHOLD
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through BPE and return digests of the token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_classes(read_documents(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("bigint")
