"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "a",
    "A",
    "12 345 !?",
    "\x00",
    "\x00" * 120,
    "non breaking    spaces\u0085 　  x",
    "Kİ ẞ é É",
    "😀🧪 家族 ภาษาไทย עברית \U0010ffff�﻿",
    "▁marked ▁▁ spaces▁",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|endoftext|> c",
    "it's they'll 'd x'S 3.14, 1,000th\r\n\r\n  indented\n\n\n\ttabbed  ",
    " " * 70 + "x" + " " * 31,
    "=" * 300,
    "ab" * 2_000,
]

_SENTENCE = (
    "a sentence that is long enough to count as a passage, from nobody@example.com"
)
EDGE_CASE_ROWS = [
    (1, _SENTENCE, "xx"),
    (1, _SENTENCE, "xx"),
    (2, _SENTENCE, None),
    (2, "a sentence that is not as long", "xx"),
    (None, "a passage from nobody", "xx"),
    (None, None, None),
    (3, "", ""),
]
CONFLICTING_COLUMN_NAMES = """
    doc row others key number piece group size content compact fingerprint document identity kind pattern vector
    score ids kinds kept shard a.b""".split()


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = "ka lo mi ne su ra ti vo ché ün".split(),
) -> str:
    """Generate text in which each word consists of one to four random syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def make_text_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(
        make_documents_table(rows).select(["doc_id", "text"])
    ).repartition(partitions)


def make_documents_table(rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def write_corpus(
    data_dir: Path, rows: Sequence[tuple] = (), vectors: Sequence[tuple] = ()
) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    embeddings = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in vectors], EMBEDDING_SCHEMA
    )
    pq.write_table(embeddings, data_dir / "embeddings.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_docs_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[tuple]
) -> DataFrame:
    """Create a documents DataFrame with extra ``CONFLICTING_COLUMN_NAMES`` columns, all set to "mine"."""
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table)
