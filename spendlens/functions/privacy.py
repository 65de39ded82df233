"""Masking and redaction of personal identifiers for public display."""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, is_blank

# label shown instead of a tax id that is neither a person id nor a well-formed company id
RESTRICTED_LABEL = "[documento restrito]"

# an 11-digit person id, plain or punctuated (ddd.ddd.ddd-dd), not part of a longer number
PERSON_ID_PATTERN = r"(?<![0-9])[0-9]{3}[.\s]*[0-9]{3}[.\s]*[0-9]{3}[-\s]*[0-9]{2}(?![0-9])"
PERSON_ID_MASK = "***"


def mask_tax_id(c) -> Column:
    """Person ids keep digits 4-9 only; company ids written with id punctuation pass; others are restricted."""
    v = col_of(c)
    digits = F.regexp_replace(v, r"[^0-9]", "")
    return (
        F.when(is_blank(v), F.lit(None).cast("string"))
        .when(
            F.length(digits) == 11,
            F.concat(F.lit("***."), F.substring(digits, 4, 3), F.lit("."), F.substring(digits, 7, 3), F.lit("-**")),
        )
        .when((F.length(digits) == 14) & v.rlike(r"^[0-9./\s-]+$"), v)
        .otherwise(F.lit(RESTRICTED_LABEL))
    )


def redact_person_ids(c) -> Column:
    """Replace every embedded 11-digit person id by a mask; longer numbers are spared."""
    return F.regexp_replace(col_of(c), PERSON_ID_PATTERN, PERSON_ID_MASK)


def has_person_id(c) -> Column:
    return col_of(c).rlike(PERSON_ID_PATTERN)


def classify_tax_id(digits: Column) -> Column:
    """'company' for 14 digits, 'person' for 11, 'none' when null, 'other' otherwise."""
    return (
        F.when(digits.isNull(), F.lit("none"))
        .when(F.length(digits) == 14, F.lit("company"))
        .when(F.length(digits) == 11, F.lit("person"))
        .otherwise(F.lit("other"))
    )


def pseudonym(name: Column, masked_id: Column, secret: str) -> Column:
    """A stable reference to a person that only holders of ``secret`` can compute; accents, case and spacing don't matter."""
    def refer(names: pa.Array, ids: pa.Array) -> pa.Array:
        refs = []
        for person, number in zip(names.to_pylist(), ids.to_pylist()):
            plain = unicodedata.normalize("NFKD", person or "").encode("ascii", "ignore").decode()
            plain = re.sub(r"\s+", " ", plain, flags=re.ASCII).strip(" ").upper()
            refs.append(hmac.new(secret.encode(), f"socio|{plain}|{number or ''}".encode(), hashlib.sha256).hexdigest()[:32])
        return pa.array(refs, pa.string())

    return F.arrow_udf(refer, "string")(name, masked_id)
