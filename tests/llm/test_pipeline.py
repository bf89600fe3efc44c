import random

import corpus_pipeline
from forecourt.llm.corpus import read_documents
from forecourt.llm.tasks import materialize_and_cleanup
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    mutate_text,
    generate_text,
    collect_records,
    make_docs_with_conflicting_columns,
    write_corpus,
)


def collect_results_by_stage(spark, docs_df, data_dir) -> dict[str, list[dict]]:
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_and_cleanup(stage(spark, docs_df, data_dir))
        results[name] = collect_records(docs_df)
    return results


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [(n, generate_text(rng, 200), "xx") for n in range(20)]
    rejected_rows = [
        (20, None, "xx"),
        (21, "12 345", "xx"),
        (22, "совсем другой язык", None),
    ]
    duplicate_rows = [
        (23, clean_rows[0][1], "xx"),
        (24, mutate_text(rng, clean_rows[1][1], 3), "xx"),
    ]
    # The email address is synthetic test data.
    pii_rows = [(25, f"{generate_text(rng, 100)} nobody@example.com", "xx")]
    data_dir = write_corpus(
        tmp_path, clean_rows + rejected_rows + duplicate_rows + pii_rows
    )

    results = collect_results_by_stage(spark, read_documents(spark, data_dir), data_dir)
    remaining_ids = [sorted(row["doc_id"] for row in rows) for rows in results.values()]
    assert remaining_ids == [
        [*range(20), *extra_ids]
        for extra_ids in ([23, 24, 25], [24, 25], [25], [25], [25])
    ]
    texts = {row["doc_id"]: row["text"] for row in results["pii"]}
    assert "nobody" not in texts.pop(25) and texts == {
        doc_id: text for doc_id, text, _ in clean_rows
    }


def test_stages_preserve_extra_columns_and_handle_edge_case_rows(spark, empty_corpus):
    results = collect_results_by_stage(
        spark, make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS), empty_corpus
    )
    assert sorted((row["doc_id"] or 0) for row in results["packing"]) == [0, 1, 2]
    assert {
        row[column] for row in results["pii"] for column in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
