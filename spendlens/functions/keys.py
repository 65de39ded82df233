"""Deterministic keys: row fingerprints, supplier keys and member version keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# text written for a null cell inside a row fingerprint
NULL_TOKEN = "<nulo>"
# separator between fields of a row fingerprint (unit separator, U+001F)
FIELD_SEPARATOR = "\x1f"
# prefix of the supplier key of a supplier that has no tax id
NO_DOCUMENT_PREFIX = "SEM-DOC:"


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Lowercase hex MD5 of the fields in order, joined by U+001F, null written as a token."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in columns]
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *parts))


def supplier_key(tax_id: Column, name: Column) -> Column:
    """MD5 of the digits-only tax id, else of the no-document prefix and upper-cased name."""
    return F.md5(F.coalesce(tax_id, F.concat(F.lit(NO_DOCUMENT_PREFIX), F.upper(name))))


def member_version_key(registry_id: Column, version: Column) -> Column:
    return F.md5(F.concat(F.lit("dep|"), registry_id.cast("string"), F.lit("|"), version.cast("string")))


def office_version_key(member_id: Column) -> Column:
    return F.md5(F.concat(F.lit("lid|"), member_id.cast("string")))
