"""String cleaning helpers. Whitespace always means Unicode whitespace, including no-break spaces."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
# The characters SPACE matches. Excludes four ASCII separators that only Python treats as spaces.
_SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Suffixes and colour words that sales exports add to a collection name.
LABEL_SUFFIXES = ("_K", "_M")
COLOUR_WORDS = ("GREY", "BEIGE", "GREEN", "BLUE", "BEJ")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(_SPACES))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or all whitespace; null for null input."""
    return text.rlike(rf"\A{SPACE}*+\z")


def is_padded(text: Column) -> Column:
    """Check whether a non-blank string has leading or trailing whitespace."""
    boundary_chars = F.concat(F.left(text, F.lit(1)), F.right(text, F.lit(1)))
    return boundary_chars.rlike(SPACE) & ~is_blank(text)


def fold(text: Column) -> Column:
    """Lowercase, collapse whitespace and trim; null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), f"{SPACE}+", " ")), F.lit("")
    )


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A{SPACE}*+{pattern}{SPACE}*+\z"


def clean_label(
    label: Column,
    suffixes: Sequence[str] = LABEL_SUFFIXES,
    words: Sequence[str] = COLOUR_WORDS,
) -> Column:
    """Extract a label's base name: ``ORA GREY_K`` and ``ORA._M`` both become ``ORA``.

    Remove one trailing suffix, then one trailing full stop, then whole-word matches of ``words``.
    Matching is case-sensitive and internal spaces are preserved.
    """
    endings = [".", *suffixes, *(f".{suffix}" for suffix in suffixes)]
    trimmed = F.regexp_replace(label, rf"{_build_alternation(endings)}\z", "")
    word_pattern = (
        _build_alternation(words, after=f"(?<!{_WORD_CHARACTER})")
        + f"(?!{_WORD_CHARACTER})"
    )
    return strip(F.regexp_replace(trimmed, word_pattern, ""))


def code_letters(code: Column) -> Column:
    """Extract the ASCII letters from a code: ``AB12-c034`` becomes ``ABc``."""
    return F.regexp_replace(code, "[^A-Za-z]+", "")


def code_numbers(code: Column) -> Column:
    """Join a code's digit sequences with underscores: ``AB12-c034`` becomes ``12_034``."""
    return F.array_join(F.regexp_extract_all(code, F.lit(r"\p{Nd}+"), 0), "_")


def _build_alternation(literals: Sequence[str], after: str = "") -> str:
    """Build a regex matching any of the literals, with a first-character lookahead to fail fast."""
    first_chars = re.escape("".join(sorted({literal[0] for literal in literals})))
    alternatives = "|".join(map(re.escape, literals))
    return f"(?=[{first_chars}]){after}(?:{alternatives})" if literals else "(?!)"
