"""Text helpers with exact, documented semantics.

Word splitting follows the common "split on one space, drop trailing empty
pieces" rule used by line-oriented word counts: ``"a  b "`` gives
``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``, the empty line gives one empty
word ``[""]`` and a line of spaces gives no word at all. Tabs, no-break spaces,
punctuation and case stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character at or below U+0020 (controls and the plain space): the set a
# field trim removes from both ends of a parsed field.
LOW_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_on_space(line) -> Column:
    """Array of words of ``line``, split on U+0020 only (see module doc)."""
    c = _col(line)
    body = F.rtrim(c)  # removes trailing U+0020 only
    return (F.when(c == "", F.array(F.lit("")))
             .when(body == "", F.array().cast("array<string>"))
             .otherwise(F.split(body, " ", -1)))


def trim_control(text) -> Column:
    """Remove every character at or below U+0020 from both ends."""
    return F.btrim(_col(text), F.lit(LOW_CHARS))


def is_long_text(text, allow_plus: bool = True) -> Column:
    """True when ``text`` is an optional sign and decimal digits fitting a
    signed 64-bit integer (nothing else, no spaces)."""
    pattern = r"^[+-]?[0-9]+\z" if allow_plus else r"^-?[0-9]+\z"
    c = _col(text)
    return F.coalesce(c.rlike(pattern) & c.try_cast("bigint").isNotNull(), F.lit(False))


def parse_long(text, allow_plus: bool = True) -> Column:
    """``text`` as a bigint when :func:`is_long_text` holds, else null."""
    c = _col(text)
    return F.when(is_long_text(c, allow_plus), c.try_cast("bigint"))


def decode_utf8(binary) -> Column:
    """Decode bytes as UTF-8; each maximal invalid byte sequence becomes U+FFFD.

    Null stays null. The cast keeps the raw bytes and ``make_valid_utf8``
    repairs them, both inside the JVM.
    """
    return F.make_valid_utf8(_col(binary).cast("string"))
