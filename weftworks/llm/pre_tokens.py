"""A ``tokenizers`` tokenizer split into two stages: pre-tokenization and subword tokenization.

Pieces never cross a pre-token boundary, so the expensive second stage only needs to run once per
distinct pre-token. The ids match those of ``encode(text, add_special_tokens=False)``.
"""

import codecs
import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from weftworks.llm import arrays

# Pre-tokenization rules of a word-level vocabulary: lowercase, drop whitespace and split between
# letters, digits and symbols. Under these rules each distinct word only needs to be split once.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
# Latin-1 and basic Cyrillic letters (stable across Unicode versions), then trailing punctuation.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]*)(?P<marks>[.,;:!?]*)$"

# A byte-level vocabulary maps printable bytes to themselves, and the rest to U+0100 and above.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class PreTokenizingTokenizer:
    """Two-stage tokenizer built from a JSON string. Each special token encodes to a single id."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = _compile_special_token_pattern(tokenizer)
        self._cuts_words = _has_word_rules(tokenizer)
        if self._cuts_words:
            self._splitter = self._splitter[0]

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct pre-tokens, and each text as a list of indices into them."""
        if not self._cuts_words:
            pre_tokenized = pa.array(
                map(self._cut, texts.to_pylist()), pa.list_(pa.string())
            )
            return arrays.dictionary_encode_lists(pre_tokenized)
        words, word_indices = arrays.dictionary_encode_lists(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        distinct, pre_token_indices = arrays.dictionary_encode_lists(
            self._cut_words(words)
        )
        return distinct, arrays.expand_indices(word_indices, pre_token_indices)

    def pieces(self, pre_tokens: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        for pre_token in pre_tokens:
            if pre_token in special_ids:
                ids.append(special_ids[pre_token])
            else:
                if self._cuts_words:
                    pre_token, _ = codecs.charmap_decode(
                        pre_token.encode(), None, _BYTE_LETTERS
                    )
                ids += [piece.id for piece in tokenize(pre_token)]
            offsets.append(len(ids))
        return arrays.build_list_array(np.array(offsets), pa.array(ids, pa.int32()))

    def _cut_words(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize plain words in bulk with Arrow; fall back to ``tokenizers`` for the rest."""
        matches = pc.extract_regex(words, _PLAIN_WORD)
        letters, punctuation = matches.flatten()
        delimited = pc.binary_join_element_wise(
            pc.utf8_lower(letters), punctuation, " "
        )
        fallback = [
            " ".join(self._cut(word))
            for word in words.filter(matches.is_null()).to_pylist()
        ]
        delimited = pc.replace_with_mask(
            delimited, matches.is_null(), pa.array(fallback, pa.string())
        )
        return pc.ascii_split_whitespace(delimited)

    def _cut(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(part)
                continue
            part = self._normalizer.normalize_str(part) if self._normalizer else part
            splits = (
                self._splitter.pre_tokenize_str(part)
                if self._splitter
                else [(part, None)]
            )
            pre_tokens.extend(pre_token for pre_token, _ in splits)
        return pre_tokens


def _compile_special_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    for token in added_tokens:
        is_normalized = token.normalized and tokenizer.normalizer is not None
        if token.lstrip or token.rstrip or token.single_word or is_normalized:
            raise ValueError(
                f"The added token {token.content!r} is not matched literally."
            )
    longest_first = sorted(
        (token.content for token in added_tokens), key=len, reverse=True
    )
    return re.compile("(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")")


def _has_word_rules(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    normalizers = json.loads(tokenizer.normalizer.__getstate__()).get("normalizers")
    pre_tokenizers = json.loads(tokenizer.pre_tokenizer.__getstate__()).get(
        "pretokenizers", []
    )
    splits_words = normalizers == _WORD_NORMALIZERS and pre_tokenizers[:-1] == [
        _WORD_SPLIT
    ]
    return splits_words and _BYTE_LEVEL.items() <= pre_tokenizers[-1].items()
