"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. The first stage drops null and empty texts; later stages treat both as empty. An empty
input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm.corpus import read_documents, tokenizer_file
from forecourt.llm.exact_copies import drop_exact_duplicates
from forecourt.llm.language import drop_unidentified, train_language_filters
from forecourt.llm.near_copies import drop_near_duplicates
from forecourt.llm.packing import tokenize_and_split, pack_pieces
from forecourt.llm.queries import PACKING_TOKENIZER
from forecourt.llm.surrogates import get_secret_key, replace_personal_data
from forecourt.llm.tasks import apply_preserving_columns
from forecourt.sources.scratch import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the documents' labels and drop documents that match no known language."""
    return drop_unidentified(docs, train_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    pseudonymized = apply_preserving_columns(
        docs, lambda df: replace_personal_data(df, get_secret_key(spark))
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into sequences of at most 2,048 tokens."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_file(PACKING_TOKENIZER), with_ids=False)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
