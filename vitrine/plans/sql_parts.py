"""Pieces for writing the DuckDB statements that state what each report returns.

The statements run over the landed tables registered as views under their
own names; tests compare each job with its statement.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
NOT_SALES = "('Cancelled', 'Returned')"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ as UTC wall-clock time."""
    return f"timezone('UTC', {ts})"


def utc_date(ts: str) -> str:
    return f"CAST({utc(ts)} AS DATE)"


def key(*parts: str) -> str:
    """The surrogate key: SHA-256 of '<length>:<text>' parts, NULL written as '-'."""
    enc = [f"coalesce(CAST(length(CAST({p} AS VARCHAR)) AS VARCHAR) || ':' || CAST({p} AS VARCHAR), '-')"
           for p in parts]
    return f"sha256({' || '.join(enc)})"


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / ({den}) END)"


def title_case(s: str) -> str:
    """Upper-case letters after the start, whitespace or ASCII punctuation; lower the rest."""
    return (f"(CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({s}) + 1), lambda i: CASE WHEN i = 1 OR regexp_matches("
            f"substring({s}, i - 1, 1), '[[:space:][:punct:]]') THEN upper(substring({s}, i, 1)) "
            f"ELSE lower(substring({s}, i, 1)) END), '') END)")


def place(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR {c} IN ('UNKNOWN', 'Unknown City', 'Unknown State', 'N/A') "
            f"THEN 'UNKNOWN' ELSE {c} END)")


def date_sk(ts: str) -> str:
    return f"CAST(strftime({utc(ts)}, '%Y%m%d') AS BIGINT)"


def time_sk(ts: str) -> str:
    return f"CAST(strftime({utc(ts)}, '%H%M%S') AS BIGINT)"


def whole_seconds(start: str, end: str) -> str:
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return f"CAST(CASE WHEN {d} >= 0 THEN {d} // 1000000 ELSE -((-{d}) // 1000000) END AS BIGINT)"


def asc(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
