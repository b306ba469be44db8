"""Text cleaning and normalization for comparisons."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: six control characters and all separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Placeholders that spreadsheets and scripts write for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Code point ranges containing precomposed Latin, Greek and Cyrillic letters.
_ACCENTED_RANGES = (range(0x00C0, 0x0500), range(0x1E00, 0x2000))


def strip(text: Column) -> Column:
    """Remove surrounding whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_name(text: Column) -> Column:
    """Normalize a name for the warehouse: strip whitespace and lowercase it, preserving accents."""
    return F.lower(strip(text))


def clean_code(text: Column) -> Column:
    """Strip and lowercase an order file field, returning null if it is blank or a missing-value token."""
    # Skip stripping where possible: it is slow, and nearly every value starts and ends with a visible ASCII character.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    stripped = F.when(is_trimmed, text).otherwise(strip(text))
    return F.when(~stripped.isin(*MISSING_TOKENS), F.lower(stripped))


def fold(text: Column) -> Column:
    """Return a case- and accent-insensitive key for grouping and sorting names.

    ``É`` becomes ``e``, whether it is precomposed or a base letter with a combining mark.
    """
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_table()), r"\p{Mn}", ""
    )


def fold_sql(expression: str) -> str:
    """Return the SQL equivalent of ``fold`` for use in view definitions."""
    accented, base_letters = _build_accent_table()
    return rf"regexp_replace(translate(lower({expression}), '{accented}', '{base_letters}'), r'\p{{Mn}}', '')"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented lowercase letters and their base letters, using Unicode canonical decomposition (NFD)."""
    letters = (
        chr(code) for block in _ACCENTED_RANGES for code in block if chr(code).islower()
    )
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    base_letters = {
        letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1
    }
    return "".join(base_letters), "".join(base_letters.values())
