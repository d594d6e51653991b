"""Unicode-aware text expressions."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    java_method,
    lit,
    overlay,
    regexp_replace,
    replace,
    rlike,
    split,
    substring,
    transform,
    translate,
    try_url_decode,
    when,
)

# Matches one Unicode whitespace character. \s misses the non-breaking spaces found in spreadsheet exports.
SPACE = r"\p{IsWhite_Space}"

# The characters matched by SPACE. Excludes four control characters that Python also treats as whitespace.
_SPACE_CHARACTERS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

# Code point ranges for Latin-1 plus Latin Extended-A, and for the combining diacritical marks.
_LATIN_BLOCKS = (range(0x180), range(0x300, 0x370))

# Java libraries bundled with Spark. Spark has no built-in Unicode normalization, and its lower() and initcap()
# build tables for all of Unicode on first use, which stalls every new executor for several seconds.
_NORMALIZER = "com.ibm.icu.text.Normalizer"
_STRINGS = "org.apache.commons.lang3.StringUtils"
_WORDS = "org.apache.commons.text.WordUtils"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_SPACE_CHARACTERS))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return rlike(text, lit(f"[^{SPACE}]"))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, else null."""
    text = col(text) if isinstance(text, str) else text
    # Try the untrimmed value first: trimming is several times slower than matching, and few values need it.
    padded_pattern = rf"\A{SPACE}*+(?:{pattern}){SPACE}*+\z"
    return when(text.rlike(rf"\A(?:{pattern})\z"), text).when(
        text.rlike(padded_pattern), trim(text)
    )


def percent_decode(text: Column | str) -> Column:
    """Decode ``%HH`` escapes, returning the text unchanged if they are malformed."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def lower_case(text: Column | str) -> Column:
    """Lowercase the text, regardless of the executor's locale."""
    return _LOWER.or_else(text, _java(_STRINGS, "toRootLowerCase", text))


def strip_accents(text: Column | str) -> Column:
    """Apply compatibility decomposition (NFKD) and remove combining marks."""
    return _UNACCENTED.or_else(text, _strip_accents(text))


def fold(text: Column | str) -> Column:
    """Strip accents and lowercase the text."""
    return _FOLDED.or_else(
        text, _java(_STRINGS, "toRootLowerCase", _strip_accents(text))
    )


def title_case(text: Column | str) -> Column:
    """Normalize to NFC and capitalize every run of letters, including after a hyphen, apostrophe or digit."""
    lowercased = _java(
        _STRINGS, "toRootLowerCase", _java(_NORMALIZER, "compose", text, lit(False))
    )
    # WordUtils.capitalize only splits words on whitespace, so prefix each run of letters with a temporary space.
    capitalized = _java(
        _WORDS, "capitalize", regexp_replace(lowercased, r"\p{L}+", " $0")
    )
    words = split(_LOWER.apply(text), r"(?<!\p{L})(?=\p{L})")
    fast_path_words = transform(
        words, lambda word: overlay(word, _CAPITAL.apply(substring(word, 1, 1)), 1)
    )
    needs_fallback = rlike(text, lit(rf"{_LOWER.beyond}|\p{{M}}"))
    return when(
        needs_fallback, regexp_replace(capitalized, r" (?=\p{L})", "")
    ).otherwise(array_join(fast_path_words, ""))


class _LatinTranslationTable:
    """Precomputed translation table for the Latin letters and accents that convert to at most one character.

    Typical names take the fast path through Spark's native ``translate``. Only text that matches ``beyond``, a
    regex for characters the table does not cover, needs the reflection-based fallback.
    """

    def __init__(self, convert: Callable[[str], str]) -> None:
        mapping = {
            character: convert(character)
            for block in _LATIN_BLOCKS
            for character in map(chr, block)
        }
        # Sort characters to delete last: translate() drops those with no counterpart in the replacement string.
        changed_chars = sorted(
            (
                c
                for c, converted in mapping.items()
                if converted != c and len(converted) < 2
            ),
            key=lambda c: not mapping[c],
        )
        self._old = "".join(changed_chars)
        self._new = "".join(map(mapping.get, changed_chars))
        block_ranges = "".join(
            rf"\x{{{block[0]:x}}}-\x{{{block[-1]:x}}}" for block in _LATIN_BLOCKS
        )
        self.beyond = f"[[^{block_ranges}]{''.join(c for c, converted in mapping.items() if len(converted) > 1)}]"

    def apply(self, text: Column | str) -> Column:
        return translate(text, self._old, self._new)

    def or_else(self, text: Column | str, fallback: Column) -> Column:
        return when(rlike(text, lit(self.beyond)), fallback).otherwise(self.apply(text))


def _strip_combining_marks(character: str) -> str:
    return "".join(
        part
        for part in unicodedata.normalize("NFKD", character)
        if unicodedata.category(part)[0] != "M"
    )


_LOWER = _LatinTranslationTable(str.lower)
_CAPITAL = _LatinTranslationTable(str.title)
_UNACCENTED = _LatinTranslationTable(_strip_combining_marks)
_FOLDED = _LatinTranslationTable(
    lambda character: _strip_combining_marks(character).lower()
)


def _strip_accents(text: Column | str) -> Column:
    return regexp_replace(
        _java(_NORMALIZER, "decompose", text, lit(True)), r"\p{M}+", ""
    )


def _java(owner: str, method: str, *arguments: Column | str) -> Column:
    """Call a static Java method via reflection. Arguments must not be null."""
    return java_method(lit(owner), lit(method), *arguments)
