"""Parsing the guarantor list stored as JSON text in ``txn_ledger.guarantors``.

Two readers exist:

* strict: the text must have one fixed shape,
  ``[{"NAME": "<name>", "PERCENTAGE": <number>}, ...]``; any fault rejects the
  whole list.  The shape has no recursion, so it is checked with one anchored
  regular expression (possessive quantifiers keep it linear on long lists) and
  the entries are then pulled out with ``regexp_extract_all``.  Everything runs
  in the JVM.
* lenient: ``from_json`` with an ``array<map<string,string>>`` schema, which
  accepts any JSON array of objects (single quotes allowed, trailing text
  ignored) and yields null names or shares where keys are missing.

The share is a fraction: 0.6 means 60%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backstop.schemas import LENIENT_SHARE, STRICT_SHARE

# White space allowed around every token: spaces, tabs and line breaks.
_WS = r"[ \t\r\n]*+"
_NAME = r'"[^"]*+"'
_NUMBER = r"-?+[0-9]++(?:\.[0-9]++)?+"
_ENTRY = (
    r"\{" + _WS + r'"NAME"' + _WS + ":" + _WS + _NAME + _WS + "," + _WS
    + r'"PERCENTAGE"' + _WS + ":" + _WS + _NUMBER + _WS + r"\}"
)
# The whole text: '[', zero or more entries separated by commas, ']'.
STRICT_LIST_PATTERN = (
    r"\A" + _WS + r"\[" + _WS + "(?:" + _ENTRY + "(?:" + _WS + "," + _WS + _ENTRY + ")*+)?+"
    + _WS + r"\]" + _WS + r"\z"
)
# One entry inside a list already known to be valid.  Names hold no quotes, so
# every match starts at a real entry; white space at the start of a name is
# dropped, at its end it is kept.
STRICT_NAME_PATTERN = r'"NAME"[ \t\r\n]*:[ \t\r\n]*"[ \t\r\n]*([^"]*)"'
STRICT_SHARE_PATTERN = r'"PERCENTAGE"[ \t\r\n]*:[ \t\r\n]*(-?[0-9]+(?:\.[0-9]+)?)'

LENIENT_SCHEMA = "array<map<string,string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_valid(text: Column | str) -> Column:
    """True when the text has the fixed list shape; false for null text."""
    t = _col(text)
    return F.coalesce(t.rlike(STRICT_LIST_PATTERN), F.lit(False))


def strict_guarantors(text: Column | str) -> Column:
    """``array<struct<name, percentage decimal(20,10)>>``; null when invalid."""
    t = _col(text)
    names = F.regexp_extract_all(t, F.lit(STRICT_NAME_PATTERN), 1)
    shares = F.regexp_extract_all(t, F.lit(STRICT_SHARE_PATTERN), 1)
    entries = F.transform(
        F.arrays_zip(names.alias("n"), shares.alias("p")),
        lambda e: F.struct(
            e["n"].alias("name"),
            e["p"].try_cast(STRICT_SHARE).alias("percentage"),
        ),
    )
    return F.when(strict_valid(t), entries)


def lenient_accepted(text: Column | str) -> Column:
    """True when ``from_json`` reads the text as an array of objects."""
    return F.coalesce(F.from_json(_col(text), LENIENT_SCHEMA).isNotNull(), F.lit(False))


def lenient_guarantors(text: Column | str, share_scale: int | None = 2) -> Column:
    """``array<struct<name, share>>`` read leniently; null when rejected.

    The share is the ``PERCENTAGE`` value as a number (numeric text and
    exponents allowed), rounded half away from zero to ``share_scale`` places,
    or null when it is absent or not numeric.
    """
    parsed = F.from_json(_col(text), LENIENT_SCHEMA)
    if share_scale is None:
        share_type = STRICT_SHARE.simpleString()
    else:
        share_type = f"decimal({3 + share_scale},{share_scale})"
    return F.transform(
        parsed,
        lambda m: F.struct(
            m["NAME"].alias("name"),
            m["PERCENTAGE"].try_cast(share_type).alias("share"),
        ),
    )


__all__ = [
    "STRICT_LIST_PATTERN",
    "LENIENT_SHARE",
    "strict_valid",
    "strict_guarantors",
    "lenient_accepted",
    "lenient_guarantors",
]
