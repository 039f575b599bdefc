"""Text column expressions used by cleaning, profiling and matching.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping a value: every code point
# for which Unicode-aware string stripping reports white space (tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# space, next line, no-break space, ogham space, the general-punctuation spaces,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space).
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text tokens that stand for a missing value once a value is stripped (the
# empty string is handled separately).
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_null_token(stripped: Column, tokens=NULL_TOKENS) -> Column:
    """True when an already stripped value is empty or a null token."""
    return (stripped == F.lit("")) | stripped.isin(list(tokens))


def clean_text(c: Column, tokens=NULL_TOKENS) -> Column:
    """Strip a value and turn empty values and null tokens into NULL."""
    s = strip_ws(c)
    return F.when(~is_null_token(s, tokens), s)


def title_case(c: Column) -> Column:
    """Title-case a label: a letter is upper case at the start or after a
    non-letter and lower case elsewhere ('wON' -> 'Won',
    'closed-won' -> 'Closed-Won')."""
    # Split after every non-letter, so each piece is a run of letters ending in
    # at most one non-letter; initcap then upper-cases the first letter of the
    # piece and lower-cases the rest.
    pieces = F.split(c, r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def fold_name(c: Column) -> Column:
    """Lower-case a name and drop every character that is not a letter or digit,
    so 'Arcus  Lite', 'ArcusLite' and 'arcus-lite' fold to the same form."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "")


def normalize_header(name: str) -> str:
    """Header normalisation: strip, lower-case, each space becomes '_'."""
    return name.strip().lower().replace(" ", "_")


class ColumnCollisionError(ValueError):
    """Raised when two headers normalise to the same name."""


def normalize_headers(names: Sequence[str], aliases: Mapping[str, str] | None = None) -> list[str]:
    """Every header normalised, then replaced by its alias if it has one; fails
    when that gives two columns one name."""
    found = [normalize_header(n) for n in names]
    found = [(aliases or {}).get(n, n) for n in found]
    repeated = sorted({n for n in found if found.count(n) > 1})
    if repeated:
        raise ColumnCollisionError(f"several headers stand for {', '.join(repeated)}: {list(names)}")
    return found
