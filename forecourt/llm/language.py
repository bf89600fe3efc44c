"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
interleaved by slot, so one lookup returns a bitmask of all the languages that contain an n-gram. A text's hits are
counted per language and corrected for each filter's false positive rate, and the top-scoring language is predicted.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)

from forecourt.llm.arrays import GOLDEN_GAMMA, mix64
from forecourt.llm.tasks import (
    Columns,
    map_groups,
    repartition_if_small,
    materialize_and_cleanup,
    with_computed_columns,
    apply_preserving_columns,
)
from forecourt.sources.scratch import scratch_scope

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 3, 5)
# An n-gram's hash is split into three 21-bit probe positions.
_PROBES, _SLOT_BITS = 3, 21
# Minimum relative frequency of an n-gram. This caps each filter at half a million n-grams.
_MIN_RATE = 2e-6
# An n-gram that is this many times more frequent in another language is treated as quoted foreign text.
_FOREIGN_RATIO = 4
_CHUNK_CHARS = 2**16
_DOCUMENTS_PER_COUNT = 100
_BITS_OF_MASK = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained language identification model. Uses 2 MB per eight languages, regardless of corpus size."""

    languages: tuple[str, ...]
    planes: np.ndarray
    """``planes[p, slot]`` holds the slot's bit for each of the languages ``8 * p`` to ``8 * p + 7``."""
    false_positive_rates: np.ndarray

    @classmethod
    def from_filters(cls, filters: dict[str, bytes]) -> "LanguageFilters":
        """Build the model by interleaving one bit-packed Bloom filter per language."""
        planes = np.zeros((-(-len(filters) // 8), 1 << _SLOT_BITS), np.uint8)
        fp_rates = []
        for lang_index, packed in enumerate(filters.values()):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
            planes[lang_index // 8] |= bits << (7 - lang_index % 8)
            fp_rates.append(bits.mean() ** _PROBES)
        return cls(tuple(filters), planes, np.array(fp_rates))

    def shares(self, text: str) -> np.ndarray:
        """Estimate the fraction of the text's n-grams in each language's filter, corrected for false positives."""
        mask_counts = np.zeros((len(self.planes), 256))
        total_ngrams = 0
        for ngrams in _hash_ngrams(text):
            first_probe, *other_probes = _probe_positions(ngrams)
            for plane, plane_counts in zip(self.planes, mask_counts):
                masks = plane.take(first_probe)
                for slots in other_probes:
                    masks &= plane.take(slots)
                plane_counts += np.bincount(masks, minlength=256)
            total_ngrams += len(ngrams)
        hits = (mask_counts @ _BITS_OF_MASK).ravel()[: len(self.languages)]
        return (hits / max(total_ngrams, 1) - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the top-scoring language and its score, clipped to [0, 1]."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        scores = self.shares(text)
        best_index = int(scores.argmax())
        return self.languages[best_index], min(max(float(scores[best_index]), 0.0), 1.0)


def train_language_filters(
    labelled_docs: DataFrame, documents_per_language: int = 2_000
) -> LanguageFilters:
    """Train the filters on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Languages with more than ``documents_per_language`` documents are downsampled to about that many by text hash.
    Duplicate texts count once.
    """
    labelled_docs = labelled_docs.select("lang", "text").dropna()
    doc_counts = labelled_docs.groupBy("lang").count().collect()
    doc_counts = dict(sorted(doc_counts, key=lambda row: (-row["count"], row["lang"])))
    if not doc_counts:
        return LanguageFilters.from_filters({})

    lang_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast("int")
    hash_bucket = pmod(xxhash64("text"), lit(list(doc_counts.values()))[lang_index])
    sample = labelled_docs.filter(hash_bucket < documents_per_language).select(
        lang_index.alias("language"),
        floor(hash_bucket / _DOCUMENTS_PER_COUNT).alias("part"),
        "text",
    )
    sample = sample.distinct().withColumn("text", make_valid_utf8("text"))
    with scratch_scope():
        counts = map_groups(
            sample,
            ["language", "part"],
            _count_grams,
            "language int, gram long, n long",
        )
        counts = materialize_and_cleanup(
            counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
        )
        totals = dict(counts.groupBy("language").sum("n").collect())
        rate = (
            col("n")
            / lit([totals.get(language, 1) for language in range(len(doc_counts))])[
                col("language")
            ]
        )
        ngram_rates = counts.withColumns(
            {"rate": rate, "top_rate": F.max(rate).over(Window.partitionBy("gram"))}
        )
        selected_ngrams = ngram_rates.filter(
            col("rate") >= greatest(lit(_MIN_RATE), col("top_rate") / _FOREIGN_RATIO)
        )
        filters = zip(
            doc_counts, _build_bloom_filters(selected_ngrams, len(doc_counts))
        )
        return LanguageFilters.from_filters(
            {language: bits.tobytes() for language, bits in filters if bits.any()}
        )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using only each row's full text. Does not shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language with more labelled documents, then to the name that sorts first.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in batches:
            if len(texts):
                yield list(
                    zip(
                        *(
                            broadcast_filters.value.predict(text.as_py())
                            for text in texts
                        )
                    )
                )

    return with_computed_columns(
        repartition_if_small(docs),
        make_valid_utf8("text"),
        predict,
        "lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep rows whose text has letters and scores at least ``min_score`` in some language. Columns are unchanged.

    If the model has no languages, texts can't be scored, so only those without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return apply_preserving_columns(
        docs, lambda texts: identify_language(texts, filters).filter(is_identified)
    )


def _count_grams(group: Columns) -> list[np.ndarray]:
    chunks = [
        np.unique(ngrams, return_counts=True)
        for text in group["text"]
        for ngrams in _hash_ngrams(text)
    ]
    ngrams, inverse = np.unique(
        np.concatenate([ngrams for ngrams, _ in chunks]), return_inverse=True
    )
    counts = np.bincount(
        inverse, np.concatenate([counts for _, counts in chunks])
    ).astype(np.int64)
    return [np.full(len(ngrams), group["language"][0]), ngrams.view(np.int64), counts]


def _build_bloom_filters(ngrams: DataFrame, languages: int) -> np.ndarray:
    """Build each language's filter as 64-bit words. The driver collects only these, at most 256 KB per language."""
    probes = [
        pmod(shiftright("gram", _SLOT_BITS * probe), lit(1 << _SLOT_BITS))
        for probe in range(_PROBES)
    ]
    slots = ngrams.select("language", explode(array(*probes)).alias("slot"))
    words = slots.groupBy("language", shiftright("slot", 6)).agg(
        expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    lang_indices, word_indices, bits = (
        column.to_numpy() for column in words.toArrow().columns
    )
    filters = np.zeros((languages, (1 << _SLOT_BITS) // 64), "<i8")
    filters[lang_indices, word_indices] = bits
    return filters


def _probe_positions(ngrams: np.ndarray) -> list[np.ndarray]:
    return [
        (ngrams.view(np.int64) >> (_SLOT_BITS * probe)) & ((1 << _SLOT_BITS) - 1)
        for probe in range(_PROBES)
    ]


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes of the lower-cased text in chunks. Runs of non-letters collapse to one separator."""
    codes = _build_lowercase_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) != 0)]
    for start in range(0, len(codes), _CHUNK_CHARS):
        chunk = codes[start : start + _CHUNK_CHARS + _NGRAM_SIZES[-1] - 1].astype(
            np.uint64
        )
        letters = chunk[:_CHUNK_CHARS]
        hashes, ngrams = chunk, [letters[letters != 0]]
        for ngram_size in range(2, _NGRAM_SIZES[-1] + 1):
            hashes = (hashes[:-1] + 1) * GOLDEN_GAMMA + chunk[ngram_size - 1 :]
            if ngram_size in _NGRAM_SIZES:
                ngrams.append(hashes[:_CHUNK_CHARS])
        yield mix64(np.concatenate(ngrams))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lower case and everything else to 0."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    # Unicode has no letters beyond its first four planes.
    for character in map(chr, range(4 << 16)):
        if unicodedata.category(character)[0] in "LM":
            codes[ord(character)] = ord(character.lower()[0])
    return codes
