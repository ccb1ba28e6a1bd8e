"""Test each corpus pipeline stage, and run every job on empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tagtide.llm import jobs
from tagtide.runtime.scratch import materialize
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    sample_rows,
    table,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, sample_dir):
    sample = sample_rows(sample_dir, "documents", "doc_id", "text", "lang", "source")[
        :300
    ]
    benchmark_text = max(
        (text for (text,) in sample_rows(sample_dir, "benchmark", "text")), key=len
    )
    words = " ".join(text for _, text, lang, _ in sample if lang == "en").split()
    clean_text = " ".join(words[::97][:400])
    long_text = " ".join(reversed(words))
    injected_docs = [
        (-1, None, "en", "a"),
        (-2, "", None, "a"),
        (-3, "123 456", "en", "a"),
        (-4, f"{clean_text} again", "en", "a"),
        (-5, clean_text, None, None),
        (-5, clean_text, None, None),
        (-6, benchmark_text, None, "a"),
        (None, long_text, "en", "a"),
    ]
    input_df = table(spark, sample + injected_docs, DOCUMENT_SCHEMA)
    docs_df = input_df = with_clashing_columns(
        input_df, "rejected", "kept", "contaminated", "epoch"
    )
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        rows = docs_df.collect()
        assert_clashing_columns_kept(rows)
        counts_by_stage[name] = Counter(row.doc_id for row in rows)

    def get_injected_counts(name):
        return {
            doc_id: n
            for doc_id, n in counts_by_stage[name].items()
            if doc_id is None or doc_id < 0
        }

    assert get_injected_counts("language_id") == {-4: 1, -5: 2, -6: 1, None: 1}
    assert get_injected_counts("near_dedup") == {-5: 1, -6: 1, None: 1}
    assert get_injected_counts("decontamination") == {-5: 1, None: 1}
    assert len(counts_by_stage["decontamination"]) > 0.8 * len(sample)
    assert counts_by_stage["mixing"].keys() <= counts_by_stage["decontamination"].keys()
    assert set(counts_by_stage["mixing"].values()) == {1, 2}
    assert counts_by_stage["sharding"] == counts_by_stage["mixing"]
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "pages", "embeddings", "benchmark", "conversations"):
        empty_df = jobs.read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    all_jobs = [
        corpus_pipeline.run,
        jobs.personal_data,
        jobs.page_texts,
        jobs.nearest_vectors,
        jobs.source_mixture,
        jobs.repeated_passages,
        jobs.benchmark_overlap,
        jobs.chat_sequences,
        jobs.shard_layout,
        jobs.document_languages,
        jobs.near_duplicate_groups,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda job: job(spark.newSession(), str(tmp_path)).collect(), all_jobs
        )
    assert list(results) == [[]] * len(all_jobs)
