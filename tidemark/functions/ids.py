"""Deterministic ids derived from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_uuid(*parts: Column) -> Column:
    """A UUID-formatted id from the SHA-256 of the given values.

    Equal inputs always give the same id, so a retried task or a rerun job
    assigns the same ids again.  Nulls are encoded distinctly from empty text.
    """
    encoded = [F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]
    h = F.sha2(F.concat_ws("\u001f", *encoded), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
