"""Test that every operator handles null IDs, duplicate IDs and column name collisions."""

import pytest
from pyspark.sql.functions import array, col, length

from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.exact_copies import find_exact_copies
from forecourt.llm.language import identify_language, train_language_filters
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.near_copies import find_near_duplicates
from forecourt.llm.nearest import quantize, top_inner_products
from forecourt.llm.packing import tokenize_and_split, pack_pieces
from forecourt.llm.piece_model import PieceModel
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.queries import PACKING_TOKENIZER, PIECE_MODEL
from forecourt.llm.repeated_passages import remove_repeated_passages
from forecourt.llm.sharding import assign_shards
from forecourt.llm.surrogates import replace_personal_data
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    collect_records,
    make_docs_with_conflicting_columns,
)

COLUMN_ADDING_TRANSFORMS = {
    "language": (
        lambda df: identify_language(df, train_language_filters(df)),
        {"score"},
    ),
    "pieces": (
        lambda df: encode_pieces(df, PieceModel.load(tokenizer_file(PIECE_MODEL))),
        {"ids"},
    ),
    "surrogates": (lambda df: replace_personal_data(df, "k"), {"kinds"}),
    "exact_copies": (find_exact_copies, {"kept"}),
    "licenses": (scan_licenses, {"score"}),
    "shards": (lambda df: assign_shards(df, 3), {"shard"}),
    "passages": (remove_repeated_passages, {"kept"}),
}


@pytest.mark.parametrize("name", COLUMN_ADDING_TRANSFORMS)
def test_preserves_extra_columns_and_overwrites_only_output_columns(spark, name):
    (transform, overwritten_columns), docs_df = COLUMN_ADDING_TRANSFORMS[
        name
    ], make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    result_df = transform(docs_df)
    rows = collect_records(result_df)
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    assert {
        column
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if row[column] != "mine"
    } == overwritten_columns


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The malformed text is synthetic test data.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'6F6BFF' AS string) AS text", "'xx' AS lang"
    )
    assert (
        identify_language(docs_df, train_language_filters(docs_df)).first().lang_pred
        == "xx"
    )
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    assert (
        encode_pieces(docs_df, model, with_decoded=True).first().decoded == "ok\ufffd"
    )
    assert (
        tokenize_and_split(docs_df, tokenizer_file(PACKING_TOKENIZER)).first().length
        == 3
    )


def test_operators_with_fixed_output_schema_ignore_extra_columns(spark):
    docs_df = make_docs_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    assert find_near_duplicates(docs_df).count() == len(EDGE_CASE_ROWS)
    assert len(
        collect_records(
            pack_pieces(tokenize_and_split(docs_df, tokenizer_file(PACKING_TOKENIZER)))
        )
    ) == len(EDGE_CASE_ROWS)
    vectors_df = quantize(
        docs_df.withColumns(
            {"vec_id": col("doc_id"), "embedding": array(length("text") / 64)}
        ),
        64,
    )
    assert [
        row["vec_id"]
        for row in collect_records(
            top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 1)
        )
    ] == [2]
