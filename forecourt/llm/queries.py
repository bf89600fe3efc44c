"""Queries that run each operator on a full table from a data directory, using production settings.

Where an operator's output is large, such as token ids or rewritten bytes, the query returns digests so that two
runs or two implementations can be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from forecourt.llm.corpus import read_documents, read_embeddings, tokenizer_file
from forecourt.llm.exact_copies import find_exact_copies
from forecourt.llm.language import identify_language, train_language_filters
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.near_copies import SimilarityConfig, find_near_duplicates
from forecourt.llm.nearest import quantize, top_inner_products
from forecourt.llm.packing import tokenize_and_split, pack_pieces
from forecourt.llm.piece_model import PieceModel
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.repeated_passages import remove_repeated_passages
from forecourt.llm.sharding import assign_shards
from forecourt.llm.surrogates import get_secret_key, replace_personal_data
from forecourt.llm.tasks import materialize_and_cleanup

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 20% of documents are ``held_out`` from training to measure accuracy."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    filters = train_language_filters(docs.filter(~col("held_out")))
    return identify_language(docs.drop("lang"), filters).drop("text")


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(_read_texts(spark, data_dir), model, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with what was detected."""
    return replace_personal_data(_read_texts(spark, data_dir), get_secret_key(spark))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece within the 2,048-token training sequences."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_pieces(
        tokenize_and_split(_read_texts(spark, data_dir), tokenizer_path, with_ids=False)
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_copies(_read_texts(spark, data_dir)).drop("text")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component of near duplicates (similarity >= 85%)."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(percent=85)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text", "detections")


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot after shuffling, with its stored size and checksum.

    Shards are balanced by row count (``law`` is ``rows``). Adding a shard moves most rows, so ``grown_shard`` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    manifest = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    assigned = assign_shards(
        materialize_and_cleanup(manifest).withColumn("law", lit("rows")), num_shards
    )
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removal stats for passages of 50+ bytes repeated from earlier documents, and a digest of the retained text."""
    total_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        total_bytes.alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with components quantized to 1/64."""
    vectors = quantize(read_embeddings(spark, data_dir), scale=64)
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
