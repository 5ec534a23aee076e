"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from panelflow.llm import bpe
from panelflow.llm.decontamination import find_contamination
from panelflow.llm.documents import apply_preserving_columns, short_storage, stored
from panelflow.llm.fuzzy_passages import remove_repeated_passages
from panelflow.llm.near_duplicates import drop_near_duplicates
from panelflow.llm.queries import (
    TOXICITY_THRESHOLD,
    load_multilingual_vocabulary,
    read_documents,
    read_table,
)
from panelflow.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in `sf_dir`.

    Each row is scored independently. Rows with null or empty text are always kept.
    """
    model = fit_toxicity(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    should_keep = (col("toxicity_score") < TOXICITY_THRESHOLD) | (
        coalesce("text", lit("")) == ""
    )
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter(should_keep)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Texts without words are not grouped, but rows with the same id and text are still deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id, and recompute `n_chars`.

    A row is dropped if all its words are removed. Rows with nothing removed, such as those with a
    null text or id, are unchanged.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    updated_n_chars = when(col("n_removed") > 0, length("text"))
    return apply_preserving_columns(
        docs, remove_passages, text=col("text"), n_chars=updated_n_chars
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with the benchmark. Rows with null or empty text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` per row. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, load_multilingual_vocabulary())
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materialising each output in shared storage for the next stage to read.

    Each intermediate output is roughly corpus-sized, so it is deleted once the next is written.
    """

    def run_stages(
        stages: list, materialise: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, last_stage) = stages
        with short_storage(spark) as materialise_input:
            return materialise(
                last_stage(
                    spark, run_stages(upstream_stages, materialise_input), sf_dir
                )
            )

    return run_stages(STAGES, stored)
