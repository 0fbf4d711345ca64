"""Row identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id (name-based, version 3 layout) fixed by the given parts.

    The same source row always gets the same id, so reloading a file can be
    recognised and skipped instead of duplicating the table.
    """
    h = F.md5(F.concat_ws("\u001f", *[p.cast("string") for p in parts]))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12))


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row (not repeatable across runs)."""
    return F.expr("uuid()")
