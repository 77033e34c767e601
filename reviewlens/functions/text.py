"""Column expressions for review summaries.

All of them are built from Spark's own string functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 24 punctuation characters that summaries lose before they are split
# into words; each one is replaced by a space, never deleted.
PUNCTUATION = "_|$#<>^=[]*/\\,;.-:()?!\"'"

# Word separators of the top-words report: space, tab, line feed, carriage
# return and form feed.
WORD_SEPARATORS = " \t\n\r\f"

# Characters removed by "stripping": every code point up to U+0020.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def replace_punctuation(c: Column | str) -> Column:
    """Turn each of the 24 punctuation characters into a space."""
    return F.translate(_col(c), PUNCTUATION, " " * len(PUNCTUATION))


def has_visible_char(c: Column | str) -> Column:
    """True when a string holds some character above U+0020."""
    return F.length(strip_control(c)) > 0


def summary_has_content(c: Column | str) -> Column:
    """True when the summary keeps a visible character once punctuation is gone."""
    return _col(c).isNotNull() & has_visible_char(replace_punctuation(c))


def summary_words(c: Column | str) -> Column:
    """Array of lower-cased words of a summary.

    Punctuation and the five separators are mapped to spaces in one
    ``translate``; the string is split at single spaces, the empty pieces
    between consecutive separators are dropped, and every remaining token is
    stripped of control characters, so a token made only of control
    characters becomes the empty word.
    """
    blanks = PUNCTUATION + WORD_SEPARATORS[1:]
    spaced = F.translate(F.lower(_col(c)), blanks, " " * len(blanks))
    pieces = F.filter(F.split(spaced, " ", -1), lambda t: t != "")
    return F.transform(pieces, strip_control)


def leading_word(c: Column | str) -> Column:
    """Case-kept first word: the cleaned summary up to its first space, stripped."""
    return strip_control(F.substring_index(replace_punctuation(c), " ", 1))
