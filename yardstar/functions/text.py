"""Parsing and normalizing addresses, names and identifiers."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, split_part, translate, when

# LIKE pattern for addresses formatted as "street, city - state".
ADDRESS_WITH_CITY = "%, % - %"


def split_field(text: Column, delimiter: str, position: int) -> Column:
    """Return the field at a 1-based position, or an empty string if it is out of range."""
    return split_part(text, lit(delimiter), lit(position))


def extract_city(address: Column) -> Column:
    """Extract the city between the first comma and the next comma or hyphen, preserving whitespace."""
    city = split_field(split_field(address, ",", 2), "-", 1)
    return when(address.like(ADDRESS_WITH_CITY), city.substr(1, 100))


def extract_state(address: Column) -> Column:
    """Extract the state after the first hyphen, up to the next one, preserving whitespace."""
    return when(
        address.like(ADDRESS_WITH_CITY), split_field(address, "-", 2).substr(1, 50)
    )


def extract_digits(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each character whose NFD decomposition starts with an ASCII letter to that letter in lowercase."""
    char_base_pairs = (
        (chr(code_point), unicodedata.normalize("NFD", chr(code_point))[0])
        for code_point in range(0x10000)
    )
    return {
        character: base.lower()
        for character, base in char_base_pairs
        if base in string.ascii_letters
    }


def normalize_name(text: Column | str) -> Column:
    """Normalize a name to lowercase ASCII letters so that matching ignores case, accents and whitespace."""
    folding_map = _build_ascii_folding_map()
    return regexp_replace(
        translate(text, "".join(folding_map), "".join(folding_map.values())),
        "[^a-z]",
        "",
    )
