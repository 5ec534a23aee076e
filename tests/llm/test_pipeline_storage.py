"""Tests for the size and cleanup of intermediate files written between pipeline stages."""

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages
from panelflow.runtime import get_shared_folder
from tests.helpers import get_file_mtimes, collect_sorted_rows
from tests.llm.corpus import make_numbered_docs, make_text


def test_passage_deduplication_persists_far_less_than_input_size(spark):
    texts = [make_text(seed, 2000) for seed in range(20)] * 2
    scratch_dir = get_shared_folder(spark).removeprefix("file:")
    files_before = get_file_mtimes(scratch_dir).keys()
    deduped_df = cut_repeated_passages(spark, make_numbered_docs(spark, texts), "")
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in range(20)
    ]
    new_files = get_file_mtimes(scratch_dir).keys() - files_before
    assert 0 < sum(path.stat().st_size for path in new_files) < sum(map(len, texts)) / 4


def test_only_current_stage_input_remains_on_disk(spark, tmp_path, monkeypatch):
    docs_df = make_numbered_docs(spark, [make_text(seed, 20) for seed in range(5)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    scratch_dir = get_shared_folder(spark).removeprefix("file:")
    files_before = get_file_mtimes(scratch_dir).keys()
    input_mtimes = get_file_mtimes(tmp_path)
    copy_counts = []

    def count_copies(spark, docs_df, tables_dir):
        copy_counts.append(
            len(
                {
                    path.parent
                    for path in get_file_mtimes(scratch_dir).keys() - files_before
                }
            )
        )
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", count_copies)] * 4)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(docs_df)
    assert copy_counts == [0, 1, 1, 1]
    assert get_file_mtimes(tmp_path) == input_mtimes
