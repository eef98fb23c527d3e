"""PII kinds, their candidate patterns, and the labeling functions that vote on candidates.

All patterns run in linear time and without recursion, even on very long runs of letters or digits.
The lookbehinds and possessive quantifiers exist for that purpose and do not change what matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names and family names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "Alice|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emma|Hans|"
    "Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Maria|María|"
    "Marie|Mary|Michael|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Susan|Thomas|William"
)
_FAMILY_NAMES = (
    "Bernard|Brown|Davis|Dubois|Dupont|Fernández|Fischer|Garcia|García|González|Johnson|Jones|"
    "López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Rodríguez|Schmidt|Schneider|Smith|Taylor|"
    "Wagner|Weber|Williams|Wilson"
)
# Words that mark a capitalised phrase as a location, organisation or document.
_NON_PERSON_WORDS = (
    "Airport|Avenue|Bank|Church|College|Commons|Company|County|Foundation|Hospital|Hotel|"
    "Institute|Library|Licence|License|Museum|Park|Public|Saint|San|Santa|School|Street|University"
)
# Titles and salutations that precede a person's name.
_TITLES = "Dear|Dr|Frau|Hello|Herr|Hi|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
# Words that precede a non-personal identifier, and units that follow a quantity.
_IDENTIFIER_CUES = (
    "article|build|checksum|commit|digest|hash|invoice|isbn|item|md5|model|order|part|patent|"
    "release|serial|sha|sha1|sha256|sku|ticket|timestamp|tracking|version"
)
_UNITS = "bytes|dollars|eur|euros|kg|km|ms|people|rows|seconds|tons|usd"
# Card number prefixes of the major networks.
_CARD_NETWORKS = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"

_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_ACCOUNT_CUES = (
    "account|amex|card|carte|compte|cuenta|iban|karte|konto|mastercard|tarjeta|visa"
)
_EMAIL_CUES = "contact|correo|courriel|email|mail|write"
_EMAIL_TLD_PATTERN = r"(?i)\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: regex whose leftmost, non-overlapping matches are the candidates.
        needs: cheap prefilter regex that matches every text containing a candidate.
        is_valid: validator, set only for base kinds. Candidates that pass are always accepted and
            those that fail are always rejected. The classifier decides on other kinds.
        typical: regex for high-confidence candidate formats.
        listed, also_listed: regexes for gazetteer entries to search for within a candidate.
        cues: context words that often appear shortly before this kind.
    """

    name: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column] | None = None
    typical: str | None = None
    listed: str | None = None
    also_listed: str | None = None
    cues: str | None = None


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _is_valid_card_number(text: Column) -> Column:
    """Validate the digit count and the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(text)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0
    return when(length(_extract_digits(text)).between(13, 19), passes_luhn).otherwise(
        False
    )


BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid=lambda _: lit(True),
        typical=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        listed=_EMAIL_TLD_PATTERN,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        is_valid=lambda text: text.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        typical=r"^[1-9][0-9]{1,2}\.",
        cues="address|client|host|ip|server",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        is_valid=_is_valid_card_number,
        typical=r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$",
        listed=_CARD_NETWORKS,
        cues=_ACCOUNT_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        is_valid=lambda text: length(_extract_digits(text)).between(9, 15),
        typical=r"^\+[1-9][0-9]{0,2}[ (-]",
        listed=r"^\+(?:1|33|34|44|49)",
        cues=_PHONE_CUES,
    ),
)

EXTENDED_KINDS = (
    PiiKind(
        "account",
        r"(?<![\w+-])(?<![0-9]\.)(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19}"
        r"|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)(?!\w|\.[0-9])",
        needs="[0-9]",
        typical=r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$|^[A-Z]{2}[0-9]{2} ?\w{4}(?: ?[0-9]){8}",
        listed=rf"(?=^(?:[0-9][ -]?){{15,16}}$){_CARD_NETWORKS}|^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)",
        cues=_ACCOUNT_CUES,
    ),
    PiiKind(
        "dial_number",
        r"(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{3,4}(?!\w|[.-][0-9])",
        needs="[0-9]",
        typical=r"^\+|^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        typical="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cues="security|ssn|taxpayer",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        needs="[0-9]",
        listed="^(?:AIza|AKIA|gh[opsu]_|glpat-|sk[_-]|xox[abp]-).{16}",
        cues="apikey|bearer|credential|key|passwd|password|secret|token",
    ),
    PiiKind(
        "masked_address",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(][aA][tT][\])]",
        typical=r"(?i)[\[(]dot[\])]",
        listed=_EMAIL_TLD_PATTERN,
        cues=_EMAIL_CUES,
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,3}}",
        needs=r" \p{Lu}(?<=\p{Ll} .)",
        listed=rf"(?:^| )(?:{_GIVEN_NAMES}) ",
        also_listed=rf" (?:{_FAMILY_NAMES})(?: |$)",
        cues=f"{_TITLES}|name|nom|nombre|regards|signed|sincerely",
    ),
)

KINDS = (*BASE_KINDS, *EXTENDED_KINDS)


@dataclass(frozen=True)
class Candidate:
    """A match of a kind's pattern, with its left and right context."""

    kind: PiiKind
    text: Column
    before: Column
    after: Column


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that casts its ``vote`` (+1 or -1) where it ``applies`` and abstains otherwise."""

    name: str
    vote: int
    applies: Callable[[Candidate], Column]


def _matches_pattern(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern) if pattern else lit(False)


def _is_preceded_by(candidate: Candidate, cues: str) -> Column:
    """Check whether a cue word precedes the candidate, ignoring separators and filler words."""
    filler = r"(?:\P{L}++(?:at|es|est|is|ist|me|no|number|on|to|us)){0,2}"
    return candidate.before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues}){filler}[^\p{{L}}0-9]*$"
    )


# Formats that are rarely PII: a single repeated digit, or a number with thousands separators.
_FALSE_POSITIVE_PATTERN = r"^([0-9])(?:[ .-]?\1)++$|^[0-9]{1,3}(?:[ .][0-9]{3}){2}$"

LABELING_FUNCTIONS = (
    LabelingFunction(
        "regex_form", +1, lambda c: _matches_pattern(c.text, c.kind.typical)
    ),
    LabelingFunction("regex_checked", +1, lambda c: lit(c.kind.is_valid is not None)),
    LabelingFunction(
        "regex_lookalike", -1, lambda c: c.text.rlike(_FALSE_POSITIVE_PATTERN)
    ),
    LabelingFunction(
        "gazetteer_entry", +1, lambda c: _matches_pattern(c.text, c.kind.listed)
    ),
    LabelingFunction(
        "gazetteer_second_entry",
        +1,
        lambda c: _matches_pattern(c.text, c.kind.also_listed),
    ),
    LabelingFunction(
        "gazetteer_public", -1, lambda c: c.text.rlike(rf"\b(?:{_NON_PERSON_WORDS})\b")
    ),
    LabelingFunction("context_cue", +1, lambda c: _is_preceded_by(c, c.kind.cues)),
    LabelingFunction(
        "context_thing", -1, lambda c: _is_preceded_by(c, _IDENTIFIER_CUES)
    ),
    LabelingFunction(
        "context_unit", -1, lambda c: c.after.rlike(rf"(?i)^ ?(?:{_UNITS})\b")
    ),
)
