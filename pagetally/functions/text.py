"""Title text: cutting at delimiter characters, trimming and lower-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a token: U+0000 to U+0020 (controls and space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def delimiter_class(chars: str) -> str:
    """A regex matching one maximal run of characters *not* in ``chars``.

    Every delimiter is written as ``\\x{hex}``, so regex metacharacters such as ``]``,
    ``^``, ``\\`` and ``-`` stand for themselves. The caller handles the empty set.
    """
    escaped = "".join("\\x{%x}" % ord(ch) for ch in dict.fromkeys(chars))
    return "[^" + escaped + "]+"


def split_at(text: Column | str, chars: str) -> Column:
    """Array of the maximal runs of ``text`` free of the characters in ``chars``.

    With an empty delimiter set a non-empty text is one token. NULL text gives NULL,
    which ``explode`` turns into no rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    if chars == "":
        return F.when(F.length(text) > 0, F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.regexp_extract_all(text, F.lit(delimiter_class(chars)), 0)


def trim_controls(text: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends (``trim`` alone strips only spaces)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def normalize_word(token: Column | str) -> Column:
    """Trim, then lower-case with the full Unicode mapping (İ gives i + U+0307, final Σ gives ς)."""
    return F.lower(trim_controls(token))
