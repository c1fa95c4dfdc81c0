"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece starts at the start of the text or right after whitespace or ASCII punctuation.
_PIECE_START = r"(?<=[\s\p{Punct}])"


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter after the start, a space or punctuation; lower the rest.

    Spaces are kept: ``in transit`` gives ``In Transit``, ``in-transit`` gives
    ``In-Transit`` and ``Complete `` keeps its trailing space. Spark's
    ``initcap`` only splits on spaces, so the text is split on a look-behind,
    each piece is capitalised, and the pieces are joined again.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(col, _PIECE_START)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substr(p, F.lit(2)))))
    return F.array_join(capped, "")


def last_chars_trimmed(c: Column | str, n: int = 2) -> Column:
    """The last ``n`` characters, trimmed of spaces afterwards (so 'NJ ' gives 'J')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.substring(col, -n, n))
