"""PII detection rules: high-confidence patterns, ambiguous patterns and labeling functions.

The patterns use possessive quantifiers and start only at valid match boundaries, so that Java's
regex engine neither backtracks nor recurses on long runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.llm.spans import SpanPattern, let

_DIGIT = "[0-9]"
_OPEN = r"(?<![\p{L}\p{N}])"
_CLOSE = r"(?![\p{L}\p{N}])"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,20}+"

# Matches are treated as PII whenever they pass :func:`is_certain`.
HIGH_CONFIDENCE_PATTERNS = {
    "email": SpanPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": SpanPattern(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGIT),
    "card": SpanPattern(r"[0-9](?:[\x20-]?[0-9])++", _DIGIT),
    "phone": SpanPattern(r"\+[0-9][\x20().0-9-]+[0-9]", _DIGIT),
}

# Gazetteers, in English, German, French and Spanish.
TITLES = "Mrs|Mr|Ms|Dr|Prof|Herr|Frau|Mme|Mlle|Sra|Sr"
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth"
    "|Emily|Emma|Fatima|Francisco|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia"
    "|Klaus|Laura|Linda|Louis|Lucía|Luis|Maria|María|Marie|Mary|Michael|Michel|Mohammed|Monika"
    "|Nathalie|Nicolas|Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan"
    "|Thomas|Ursula|William|Wolfgang"
)
STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd|Drive"
EMAIL_TLDS = "com|org|net|edu|gov|de|fr|es|uk"
IBAN_COUNTRY_CODES = "AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE"
CARD_ISSUER_PREFIXES = "4|5[1-5]|3[47]|6011"
KEY_PREFIXES = "AKIA|ghp_|sk_|sk-|xox[abp]-"
PLACEHOLDERS = "0000|1234|XXXX|xxxx|changeme"

# Keywords just before a span: positive cues per kind, and negative cues that apply to all kinds.
CONTEXT_CUES = {
    "email|masked_email": "mail|contact|write|kontakt|courriel|correo",
    "ip|ipv6": r"\bip\b|host|server|login|client",
    "card|account": "card|visa|iban|account|konto|karte|carte|compte|tarjeta|cuenta",
    "phone|local_phone": r"phone|\btel|call|mobile|fax|téléphone|móvil",
    "national_id": "ssn|social security|passport|taxpayer|ausweis",
    "secret": "token|secret|key|password|passwort|bearer",
    "birth_date": r"born|birth|\bdob\b|geboren|née? le|naci",
    "name": "name|dear|signed|regards|patient|appelle|llamo|nombre",
    "address": "address|lives|resid|deliver|ship",
}
NEGATIVE_CONTEXT_CUES = (
    "version|order|invoice|isbn|sku|serial|commit|checksum|sha|md5|licen[cs]e|figure"
)
UNITS = "[kmg]b|kg|km|ms|px|usd|eur"

_AT, _DOT = (rf" ?[\[(](?i:{word})[\])] ?" for word in ("at", "dot"))

# Matches are treated as PII only if the trained classifier accepts them.
AMBIGUOUS_PATTERNS = {
    "masked_email": SpanPattern(
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++", r"[\[(](?i:at)"
    ),
    "ipv6": SpanPattern(
        rf"{_OPEN}(?:\p{{XDigit}}{{1,4}}+:){{7}}\p{{XDigit}}{{1,4}}+{_CLOSE}", _DIGIT
    ),
    "account": SpanPattern(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?"
        r"|(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        _DIGIT,
    ),
    "local_phone": SpanPattern(
        r"(?<![0-9])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{6,8})(?![0-9])",
        _DIGIT,
    ),
    "national_id": SpanPattern(
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", _DIGIT
    ),
    "secret": SpanPattern(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+", _DIGIT
    ),
    "birth_date": SpanPattern(
        r"(?<![0-9])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        _DIGIT,
    ),
    "name": SpanPattern(
        rf"(?=\p{{Lu}}){_OPEN}(?:(?:{TITLES})\.?(?: {_CAPITALISED}){{1,2}}"
        rf"|(?:{GIVEN_NAMES}) {_CAPITALISED}){_CLOSE}"
    ),
    "address": SpanPattern(
        rf"(?<![0-9])[0-9]{{1,5}}+(?: {_CAPITALISED}){{1,3}}? (?:{STREET_SUFFIXES}){_CLOSE}",
        _DIGIT,
    ),
}
KINDS = (*HIGH_CONFIDENCE_PATTERNS, *AMBIGUOUS_PATTERNS)


def extract_digits(value: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def is_certain(span: Column) -> Column:
    """Check a ``HIGH_CONFIDENCE_PATTERNS`` match for valid octets, length or checksum, by kind."""

    def is_valid(digits: Column) -> Column:
        octets_in_range = F.forall(
            F.split(span.value, r"\."), lambda octet: octet.cast("double") <= 255
        )
        return (
            F.when(span.kind == "ip", octets_in_range)
            .when(span.kind == "phone", F.length(digits).between(9, 15))
            .when(
                (span.kind == "card") & F.length(digits).between(13, 19),
                _passes_luhn(digits),
            )
            .otherwise(span.kind == "email")
        )

    return let(extract_digits(span.value), is_valid)


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(in_favour), 1).when(F.lit(against), -1).otherwise(0)


def _matches_kind_pattern(
    span: Column, text: Column, patterns: dict[str, str]
) -> Column:
    """Return whether ``text`` contains a match of the pattern for the span's kind."""
    is_match = F.when(F.lit(False), False)
    for kinds, pattern in patterns.items():
        is_match = is_match.when(span.kind.isin(kinds.split("|")), text.rlike(pattern))
    return is_match.otherwise(False)


def strict_form(span: Column) -> Column:
    """Regex labeler: vote positive if the value has a format distinctive of its kind."""
    strict_patterns = {
        "|".join([*HIGH_CONFIDENCE_PATTERNS, "masked_email", "ipv6"]): "",
        "account": r"^[A-Z]{2}[0-9]{2}|^[0-9]{4}[ -]",
        "local_phone": r"^\(|^[0-9]{3}-[0-9]{3}-",
        "national_id": "^(?!000|666|9)...-(?!00)",
        "secret": "^(?=.*[a-z])(?=.*[A-Z])(?!.*--)",
        "name": rf"^(?:{TITLES})\b",
    }
    return _vote(in_favour=_matches_kind_pattern(span, span.value, strict_patterns))


def standalone(span: Column) -> Column:
    """Regex labeler: vote negative if the value is embedded in a longer identifier or path."""
    is_embedded = span.before.rlike(r"[\p{L}\p{N}/]\z") | span.after.rlike(
        r"^[\p{L}\p{N}/]|^[.,-][0-9]"
    )
    return _vote(against=is_embedded)


def known_part(span: Column) -> Column:
    """Gazetteer labeler: vote positive on a known name, street suffix, issuer, TLD or prefix."""
    gazetteer_patterns = {
        "email|masked_email": rf"(?i)\b(?:{EMAIL_TLDS})$",
        "card|account": f"^(?:{CARD_ISSUER_PREFIXES}|{IBAN_COUNTRY_CODES})",
        "secret": f"^(?:{KEY_PREFIXES})",
        "name": rf"(?:^| )(?:{GIVEN_NAMES}) ",
        "address": f" (?:{STREET_SUFFIXES})$",
    }
    return _vote(in_favour=_matches_kind_pattern(span, span.value, gazetteer_patterns))


def placeholder(span: Column) -> Column:
    """Gazetteer labeler: vote negative if the value starts with a common placeholder."""
    return _vote(
        against=F.regexp_replace(span.value, r"\W", "").rlike(f"^(?:{PLACEHOLDERS})")
    )


def cue_before(span: Column) -> Column:
    """Context labeler: vote positive if the preceding text contains a cue for the span's kind."""
    return _vote(
        in_favour=_matches_kind_pattern(span, F.lower(span.before), CONTEXT_CUES)
    )


def other_purpose(span: Column) -> Column:
    """Context labeler: vote negative if the context suggests a version, product code or quantity."""
    has_negative_cue = F.lower(span.before).rlike(rf"\b(?:{NEGATIVE_CONTEXT_CUES})\b")
    return _vote(
        against=has_negative_cue | F.lower(span.after).rlike(rf"^ ?(?:{UNITS})\b")
    )


LABELERS = (strict_form, standalone, known_part, placeholder, cue_before, other_purpose)
