"""Byte-level BPE tokenization from a ``tokenizers`` library file, encoding each distinct word once.

Plain words are encoded with ``tiktoken``, which is several times faster. It merges any adjacent pair that forms
a token, lowest id first. This produces the same ids provided that ids follow the merge order and every token's
bytes encode back to that token. Both conditions are validated on load.
"""

import json
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from forecourt.llm.segments import SegmentEncoder

# The byte-level pre-tokenizer pattern, which splits text into words.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Short ASCII, Latin, Greek or Cyrillic text, which the pattern above splits identically in every Unicode version.
_PLAIN_TEXT = "[\t\n\r -~¡-ɏΑ-ΡΣ-ώЀ-ҁ]{1,200}"

# A byte-level vocabulary represents non-printable Latin-1 bytes as characters starting at U+0100.
_BYTE_OF_CHARACTER = dict(
    enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], start=0x100)
)


def load_byte_bpe(path: Path | str) -> str:
    """Read a tokenizer's JSON definition and validate that it is a trained BPE with the standard byte-level pattern."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or not _merges_follow_id_order(
            Tokenizer.from_str(definition), config["model"].get("merges", [])
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def byte_bpe_encoder(definition: str) -> SegmentEncoder:
    """Build an encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""
    split_table, encode = _prepare_encoder(definition)
    return SegmentEncoder(split_table, partial(map, encode))


def _merges_follow_id_order(tokenizer: Tokenizer, merges: list) -> bool:
    merged = [
        tokenizer.model.tokenize("".join(pair).replace(" ", "")) for pair in merges
    ]
    return set(map(len, merged)) == {1} and all(
        first.id < second.id for [first], [second] in pairwise(merged)
    )


@lru_cache(maxsize=1)
def _prepare_encoder(definition: str) -> tuple[np.ndarray, Callable[[str], bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    ranks = {
        token.translate(_BYTE_OF_CHARACTER).encode("latin-1"): token_id
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [part.id for part in tokenizer.model.tokenize(token)] == [token_id]
    }
    fast_encode = tiktoken.Encoding(
        "plain", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    is_plain = re.compile(
        "".join(f"(?!.*{re.escape(token)})" for token in added_tokens) + _PLAIN_TEXT,
        re.DOTALL,
    ).fullmatch

    def encode(segment: str) -> bytes:
        ids = (
            fast_encode(segment)
            if is_plain(segment)
            else tokenizer.encode(segment, add_special_tokens=False).ids
        )
        return array("i", ids).tobytes()

    return _build_split_table(added_tokens), encode


def _build_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that the pattern always splits: before whitespace and before punctuation."""
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    whitespace_end_bytes = {
        char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
    }
    non_whitespace_end_bytes = [
        *alphanumeric,
        *punctuation,
        *(set(range(0x80, 0xC0)) - whitespace_end_bytes),
    ]
    split_table = np.zeros((256, 256), bool)
    split_table[np.ix_(non_whitespace_end_bytes, list(b" \t\r\n"))] = True
    split_table[np.ix_(alphanumeric, punctuation)] = True
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            split_table[pair] = False
    return split_table
