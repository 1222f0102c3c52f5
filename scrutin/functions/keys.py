"""Recovery of codes from changelog record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commune code: the first run of five digits. Candidate id: "C" then digits.
CITY_CODE_IN_KEY = r"[0-9]{5}"
CANDIDATE_ID_IN_KEY = r"C[0-9]+"


def code_from_key(key: Column, pattern: str) -> Column:
    """First match of ``pattern`` in a binary key; NULL when the key is not
    valid UTF-8 or holds no match."""
    text = key.cast("string")
    found = F.regexp_extract(text, pattern, 0)
    return F.when(F.call_function("is_valid_utf8", text), F.nullif(found, F.lit("")))
