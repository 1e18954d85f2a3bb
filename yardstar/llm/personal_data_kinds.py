"""PII kind definitions: candidate patterns, plus the validators, patterns and word lists used to label candidates.

Patterns use Java regex syntax. Possessive quantifiers and leading boundary assertions keep matching
linear in time and avoid stack growth on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names in English, French, German and Spanish.
GIVEN_NAMES_PATTERN = _any_of("""
    Alice Ana Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emma
    Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer John Jorge José Joseph Juan Julia Jürgen
    Karl Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie Mary Michael Michel Miguel Monika Nathalie
    Nicolas Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    William Wolfgang
""")
# Words indicating that a capitalized phrase names an organization, place or work.
NON_PII_WORDS_PATTERN = _any_of("""
    Agreement Avenue Bank City College Commons Company Copyright Foundation Institute Licence License Policy Reserved
    Rights School States Street Terms University
""")
# Unspecified, loopback, broadcast and netmask addresses, which do not identify a specific host.
NON_PII_IP_PATTERN = r"^(?:0\.0\.0\.0|127\.0\.0\.1|255\.255\.255\.[0-9]+)$"
NON_PII_PATTERN = rf"\b{NON_PII_WORDS_PATTERN}\b|{NON_PII_IP_PATTERN}"
# Context words that typically precede a non-personal identifier.
NEGATIVE_CUES_PATTERN = _any_of(
    "build checksum commit digest hash invoice isbn md5 order serial sha1 sha256 sku version"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), compute_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(....)(.*)$", "$2$1")
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    Attributes:
        pattern: regex that finds non-overlapping candidates, leftmost first.
        needs: prefilter, "digit" or "at", if every match contains that character; texts without it are skipped.
        check: validator for the matched value, such as a checksum.
        base: whether a candidate that passes `check` counts as PII regardless of the labeler votes.
        layout: regex for values in the standard format.
        listed: regex for values containing a gazetteer entry, such as a known prefix or name.
        cues: regex for context words that typically precede the value.
    """

    name: str
    pattern: str
    needs: str | None
    cues: str
    check: Callable[[Column], Column] | None = None
    base: bool = False
    layout: str | None = None
    listed: str | None = None


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at",
        cues=_any_of("contact correo courriel e-mail email mail write"),
        check=lambda value: lit(True),
        base=True,
        layout=r"^[A-Za-z].*\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.{_any_of('com de edu es eu fr gov io net org uk')}$",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="digit",
        cues=_any_of("address client host ip login server"),
        check=_has_valid_octets,
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9]){11,}+",
        needs="digit",
        cues=_any_of("amex card carte karte kreditkarte mastercard tarjeta visa"),
        check=lambda value: (length(_extract_digits(value)) <= 19)
        & _passes_luhn(value),
        base=True,
        layout=r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=r"^(?:2[2-7]|3[47]|4[0-9]|5[1-5]|6[025])(?:[\x20-]?[0-9]){13,14}$",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="digit",
        cues=_any_of("call fax mobile phone tel telefon teléfono téléphone"),
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        base=True,
        layout=r"^\+[0-9]{1,3}(?:[\x20.-]\(?[0-9]{1,4}\)?){3,5}$",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        needs="digit",
        cues=_any_of("call fax mobile phone tel telefon teléfono téléphone"),
        layout=r"^\(?[2-9][0-9]{2}[)\x20.-]+[2-9]",
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="digit",
        cues=_any_of("security ssn taxpayer"),
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?\b",
        needs="digit",
        cues=_any_of("account compte cuenta iban konto"),
        check=_passes_mod_97,
        listed=f"^{_any_of('AT BE BR CH DE ES FR GB IE IT NL PL PT')}",
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        needs="digit",
        cues=_any_of("apikey bearer credential key passwd password secret token"),
        layout=r"^(?:[0-9a-fA-F]{32,64}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]{24,64})$",
        listed=f"^{_any_of('AIza AKIA ghp_ glpat- sk- sk_live_ xox[bp]-')}",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,3}+",
        needs=None,
        cues=_any_of(
            "dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora sr sra"
        ),
        listed=rf"(?:^|\x20){GIVEN_NAMES_PATTERN}\x20",
    ),
)
BASE_PII_KINDS = tuple(kind for kind in PII_KINDS if kind.base)
