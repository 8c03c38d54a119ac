"""Text cleaning expressions: mis-decoding repair, suffix handling, identifiers and name keys."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character in U+0080..U+00FF / any character above U+00FF.
_LATIN1_HIGH = r"[\x{80}-\x{FF}]"
_ABOVE_LATIN1 = r"[^\x{00}-\x{FF}]"

# Registry suffix that marks a prudential-conglomerate entry.
PRUDENTIAL_SUFFIX = "- PRUDENCIAL"


def _quote(text: str) -> str:
    """Quote ``text`` literally inside a Java regular expression."""
    return r"\Q" + text + r"\E"


def repair_mojibake(c: Column) -> Column:
    """Undo UTF-8 text that was decoded as ISO-8859-1 ("SÃ£o" becomes "São").

    A value is repaired only if it holds a character above U+007F, none above
    U+00FF, and its ISO-8859-1 bytes form valid UTF-8; anything else (including
    NULL and text that is already right) is returned unchanged.  The nested CASE
    keeps ``encode`` away from characters ISO-8859-1 cannot represent.
    """
    as_utf8 = F.encode(c, "ISO-8859-1").cast("string")
    repaired = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(c)
    return F.when(c.rlike(_LATIN1_HIGH) & ~c.rlike(_ABOVE_LATIN1), repaired).otherwise(c)


def has_suffix(c: Column, suffix: str = PRUDENTIAL_SUFFIX) -> Column:
    """True when ``c`` ends with ``suffix``, ignoring trailing white space (case-sensitive)."""
    return F.coalesce(c.rlike(_quote(suffix) + r"\s*\z"), F.lit(False))


def strip_suffix(c: Column, suffix: str = PRUDENTIAL_SUFFIX) -> Column:
    """Remove ``suffix`` at the end, with the white space before and after it; other text is unchanged."""
    return F.regexp_replace(c, r"\s*" + _quote(suffix) + r"\s*\z", "")


# Letters whose one-to-one upper-case form lies in A-Z: a-z, dotless i, long s.
_LOWER_TO_ASCII_UPPER = ("abcdefghijklmnopqrstuvwxyz\u0131\u017f", "ABCDEFGHIJKLMNOPQRSTUVWXYZIS")

# Words removed from institution names before they are compared, in the order applied.
NAME_NOISE_SUBSTRINGS = ("BANCO", "BANK", "BRASIL")
NAME_NOISE_WORDS = ("SA",)


def name_key(c: Column, noise_substrings=NAME_NOISE_SUBSTRINGS, noise_words=NAME_NOISE_WORDS) -> Column:
    """Comparison key for institution names.

    Upper-case each letter (one-to-one), delete everything outside A-Z, 0-9 and
    space (accented letters are deleted, not folded), delete each noise
    substring even inside words, delete each noise word standing alone, collapse
    spaces and trim.  "Torquin Bank" gives "TORQUIN".
    """
    k = F.translate(c, *_LOWER_TO_ASCII_UPPER)
    k = F.regexp_replace(k, "[^A-Z0-9 ]", "")
    for word in noise_substrings:
        k = F.regexp_replace(k, _quote(word), "")
    for word in noise_words:
        k = F.regexp_replace(k, r"(?<![^ ])" + _quote(word) + r"(?![^ ])", "")
    k = F.regexp_replace(k, " +", " ")
    return F.trim(k)


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """``translate`` arguments that strip accents, derived from Unicode canonical decompositions.

    Every character whose canonical decomposition, without its combining
    marks, is a single other character maps to that character (é -> e,
    Å -> A, the Kelvin sign -> K); combining marks are deleted.  Characters
    that decompose into several base characters (Hangul syllables, for
    instance) are left alone: none of them yields an ASCII letter or digit,
    so for column identifiers they become separators either way.
    """
    source, target, dropped = [], [], []
    for code in range(0x110000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        if not unicodedata.decomposition(ch) and not unicodedata.combining(ch):
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
        if base == ch:
            continue
        if len(base) == 1:
            source.append(ch)
            target.append(base)
        elif not base:
            dropped.append(ch)
    # translate() deletes the characters of its first argument that have no counterpart.
    return "".join(source) + "".join(dropped), "".join(target)


def strip_accents(c: Column) -> Column:
    """Drop accents ("inclusão" -> "inclusao"), as canonical decomposition without combining marks would."""
    source, target = _accent_table()
    return F.translate(c, source, target)


def column_identifier(c: Column) -> Column:
    """Turn a published header into a lower-case column identifier.

    '(%)' becomes '_pct', accents go, letters are lower-cased, every run of
    characters other than a-z and 0-9 becomes one '_', and '_' is trimmed at
    both ends: 'Recomendam para outras pessoas(%)' -> 'recomendam_para_outras_pessoas_pct'.
    """
    k = F.replace(c, F.lit("(%)"), F.lit("_pct"))
    k = F.lower(strip_accents(k))
    k = F.regexp_replace(k, "[^a-z0-9]+", "_")
    return F.regexp_replace(k, r"\A_+|_+\z", "")
