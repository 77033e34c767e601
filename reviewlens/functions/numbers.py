"""Strict integer parsing of text fields.

A field is a number only when the whole of it is an optional sign followed by
ASCII digits and the value fits the target type. Anything else becomes NULL;
nothing ever raises, whatever ANSI mode says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_control

# \z anchors at the very end; $ would also accept a trailing line feed.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, type_name: str = "int", strip: bool = False) -> Column:
    """Parse a signed integer field, NULL when malformed or out of range.

    ``try_cast`` alone would accept padded text such as ``' 5'`` and reject
    nothing that overflows loudly, so the text is first checked against the
    sign-and-digits pattern. With ``strip=True`` characters up to U+0020 are
    removed from both ends first.
    """
    text = strip_control(c) if strip else _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def parse_int32(c: Column | str, strip: bool = False) -> Column:
    return parse_integer(c, "int", strip)


def parse_int64(c: Column | str, strip: bool = False) -> Column:
    return parse_integer(c, "bigint", strip)
