"""Normalisation of user-entered place names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null name after normalisation.
MISSING_NAME = "nan"

# Replacements not covered by Unicode decomposition.
_CHAR_REPLACEMENTS = {"ø": "o", "\N{NO-BREAK SPACE}": " "}
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}

_END_OF_COMPOSED_LATIN = 0x1F00
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# The lookbehind ensures each whitespace run is tried once, keeping matching linear on long runs.
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_LATIN_ACCENTS_PATTERN = r"(?<=\p{IsLatin})\p{M}++"


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each precomposed lowercase Latin letter to its unaccented base letter."""
    accent_map = dict(_CHAR_REPLACEMENTS)
    for letter in map(chr, range(_END_OF_COMPOSED_LATIN)):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents and unicodedata.name(base, "").startswith("LATIN SMALL"):
            accent_map[letter] = _CHAR_REPLACEMENTS.get(base, base)
    return accent_map


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents from Latin letters and trim surrounding whitespace.

    Other scripts, punctuation and inner whitespace are preserved. Null becomes ``MISSING_NAME``.
    """
    accent_map = _build_accent_map()
    lowercased = F.lower(name)
    unaccented = F.regexp_replace(lowercased, _LATIN_ACCENTS_PATTERN, "")
    unaccented = F.translate(
        unaccented, "".join(accent_map), "".join(accent_map.values())
    )
    for ligature, replacement in _LIGATURES.items():
        unaccented = F.replace(unaccented, F.lit(ligature), F.lit(replacement))
    is_ascii = F.octet_length(name) == F.length(name)
    normalized = F.when(is_ascii, lowercased).otherwise(unaccented)
    return F.coalesce(
        F.regexp_replace(normalized, _TRIM_PATTERN, ""), F.lit(MISSING_NAME)
    )
