"""Convert text to bytes, code points, words and 64-bit word hashes."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Latin-1 symbols and the General Punctuation block: quotes, dashes and special spaces.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Encode each text as UTF-8 bytes, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase each text and replace punctuation with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return (text.translate(_PUNCTUATION_TO_SPACE) for text in encode_utf8(lowercased))


def tokenize_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split each text into lowercase words without punctuation."""
    return map(bytes.split, normalize_texts(texts))


def hash_words(tokenized_texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        for words in tokenized_texts
    ]
    counts = np.fromiter(map(len, hashes), np.int64)
    return np.concatenate([np.empty(0, np.uint64), *hashes]), counts


def extend_hashes(sequence_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    mixed = (sequence_hashes ^ items) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
