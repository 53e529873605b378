"""Text cleaning expressions for vendor sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def strip_tokens(name: Column, tokens: list[Column | str]) -> Column:
    """Remove each token in order: if the name contains it (case-sensitive),
    every occurrence goes and the result is trimmed.  NULL names stay NULL and
    NULL tokens are skipped."""
    out = name
    for t in tokens:
        tok = F.lit(t) if isinstance(t, str) else t
        hit = tok.isNotNull() & out.contains(tok)
        out = F.when(hit, strip_space(F.replace(out, tok, F.lit("")))).otherwise(out)
    return out


def safe_column_name(c: Column) -> Column:
    """Every character outside A-Z, a-z, 0-9 and '_' becomes '_'; outer '_' runs go."""
    return F.regexp_replace(F.regexp_replace(c, r"[^A-Za-z0-9_]", "_"), r"^_+|_+$", "")


def safe_name(label: str) -> str:
    """Python twin of ``safe_column_name`` for renaming DataFrame columns."""
    import re
    return re.sub(r"[^A-Za-z0-9_]", "_", label).strip("_")
