"""Normalization helpers for codes and names."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NUMBER_DIGITS = 8
NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"


def rtrim_column_exprs(schema: StructType) -> list[str]:
    """Return SQL expressions that select all columns in `schema`, trimming trailing spaces from strings."""
    return [
        (
            f"rtrim({field.name}) AS {field.name}"
            if isinstance(field.dataType, StringType)
            else field.name
        )
        for field in schema
    ]


def coalesce_empty(column: str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def parse_internal_number(column: str = "ncomp_in_s") -> Column:
    """Parse an internal number as a long, returning null unless it consists of one to eight digits."""
    return F.when(
        F.col(column).rlike(rf"\A[0-9]{{1,{NUMBER_DIGITS}}}\z"),
        F.col(column).try_cast("long"),
    )


def format_internal_number(number: Column) -> Column:
    """Format an integer of at most eight digits as a zero-padded internal number."""
    return F.lpad(number.cast("string"), NUMBER_DIGITS, "0")


def normalize_name(name: Column) -> Column:
    """Keep only the ASCII letters and digits of a name's canonical Unicode decomposition (NFD), lowercased."""
    return F.lower(F.regexp_replace(_strip_accents(name), NON_ALPHANUMERIC_PATTERN, ""))


def normalize_name_words(name: Column) -> Column:
    """Split a name into normalized words, preserving order and dropping words that become empty."""
    normalized = F.lower(
        F.regexp_replace(_strip_accents(name), r"[^A-Za-z0-9\h\v]", "")
    )
    return F.array_remove(F.split(normalized, r"[\h\v]+"), "")


def _strip_accents(name: Column) -> Column:
    return F.translate(name, *_build_accent_table())


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the characters that decompose into an ASCII letter plus combining marks, and their base letters.

    Spark has no built-in Unicode normalization. No canonical decomposition contains more than one ASCII
    letter, and all such characters are in the Basic Multilingual Plane, so ``translate`` is equivalent.
    """
    base_letters = {}
    for character in map(chr, range(0x80, 0x10000)):
        if unicodedata.decomposition(character):
            letter = re.sub(
                NON_ALPHANUMERIC_PATTERN, "", unicodedata.normalize("NFD", character)
            )
            if letter:
                base_letters[character] = letter
    return "".join(base_letters), "".join(base_letters.values())
