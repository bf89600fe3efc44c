import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import language
from forecourt.llm.corpus import read_documents
from forecourt.llm.language import (
    LanguageFilters,
    drop_unidentified,
    identify_language,
    train_language_filters,
)
from forecourt.llm.queries import document_languages
from tests.llm.samples import (
    make_documents_table,
    make_text_df,
    generate_text,
    collect_records,
    read_texts,
    write_corpus,
)


def make_synthetic_languages(count: int) -> dict[str, list[str]]:
    rng = random.Random(count)
    return {
        f"l{n:02}": ["".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(12)]
        for n in range(count)
    }


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labelled_df = document_languages(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    held_out = collect_records(
        labelled_df.filter("held_out").select("lang", "lang_pred")
    )
    assert len(held_out) > 150
    assert np.mean([row["lang"] == row["lang_pred"] for row in held_out]) >= 0.97


def test_predicts_every_document_and_returns_und_only_without_letters(spark, corpus):
    texts = read_texts(corpus)
    rows = collect_records(document_languages(spark, corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, texts[row["doc_id"]] or ""))
        )
        assert 0 <= row["score"] <= 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(rng, 30),
            "secret" if zlib.crc32(str(n).encode()) % 5 == 0 else "open",
        )
        for n in range(40)
    ]
    assert {
        row["lang_pred"]
        for row in collect_records(
            document_languages(spark, write_corpus(tmp_path, rows))
        )
    } == {"open"}


def test_identifies_more_than_eight_languages_with_capped_training_sample(spark):
    rng = random.Random(0)
    languages = make_synthetic_languages(11)
    train_rows = [
        (0, generate_text(rng, 150, syllables), name)
        for name, syllables in languages.items()
        for _ in range(40)
    ]
    filters = train_language_filters(
        spark.createDataFrame(make_documents_table(train_rows)),
        documents_per_language=10,
    )
    test_rows = [
        (n, generate_text(rng, 40, syllables).upper())
        for n, syllables in enumerate(languages.values())
    ]
    predicted = {
        row["doc_id"]: row["lang_pred"]
        for row in collect_records(
            identify_language(make_text_df(spark, test_rows), filters)
        )
    }
    assert predicted == dict(enumerate(languages))

    unidentifiable_rows = [
        (20, "совсем другой язык и письмо"),
        (21, "12 34"),
        (22, None),
    ]
    assert drop_unidentified(
        make_text_df(spark, test_rows + unidentifiable_rows), filters
    ).count() == len(test_rows)


def test_corrects_for_false_positives_in_saturated_bloom_filter(spark):
    rng = np.random.default_rng(0)
    text = generate_text(random.Random(0), 3_000, list("abcdefghijklmnopqrstuvwxyz"))
    ngram_hashes = np.concatenate(list(language._hash_ngrams(text)))
    known_hashes = np.unique(ngram_hashes)[::4]
    table = pa.table(
        {
            "language": np.zeros(len(known_hashes), np.int32),
            "gram": known_hashes.view(np.int64),
        }
    )
    sparse_filter = language._build_bloom_filters(
        spark.createDataFrame(table), languages=1
    ).tobytes()
    saturated_filter = np.packbits(rng.random(8 * len(sparse_filter)) < 0.85).tobytes()
    filters = LanguageFilters.from_filters(
        {"crowded": saturated_filter, "sparse": sparse_filter}
    )
    assert filters.false_positive_rates[0] > 0.6
    assert filters.shares(text) == pytest.approx(
        [0, np.isin(ngram_hashes, known_hashes).mean()], abs=0.1
    )
    assert filters.predict(text)[0] == "sparse"


def test_chunking_preserves_all_ngram_hashes(monkeypatch):
    text = generate_text(random.Random(0), 500)
    expected = np.sort(np.concatenate(list(language._hash_ngrams(text))))
    monkeypatch.setattr(language, "_CHUNK_CHARS", 7)
    assert np.array_equal(
        np.sort(np.concatenate(list(language._hash_ngrams(text)))), expected
    )


def test_unlabelled_corpus_predicts_und_and_keeps_texts_with_letters(spark):
    docs_df = spark.createDataFrame(
        make_documents_table([(1, "words"), (2, "42"), (3, None)])
    )
    filters = train_language_filters(docs_df)
    assert {
        row["lang_pred"] for row in collect_records(identify_language(docs_df, filters))
    } == {"und"}
    assert [
        row["doc_id"] for row in collect_records(drop_unidentified(docs_df, filters))
    ] == [1]
