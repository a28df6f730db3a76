"""High-recall generation of possibly overlapping PII candidate spans, and the features used to classify them."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from flatstar.llm.pii.formats import KINDS, Span, iban_remainder, passes_luhn

# RE2 pattern matching every text that has a base span or a candidate. Other texts can skip Python processing.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[a-f]::|[\[({]at[\])}]| at [\w-]+( dot | ?[\[({]dot|\.\w)"
)

OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
OBFUSCATED_AT = r"(?:[\[({]at[\])}] ?| at |@ ?)"
OBFUSCATED_DOMAIN = re.compile(
    rf"{OBFUSCATED_AT}[\w-]{{1,63}}(?:{OBFUSCATED_DOT}[\w-]{{1,63}}){{1,6}}",
    re.I | re.A,
)
OBFUSCATED_MAILBOX = re.compile(
    rf"(?<![\w+-])[\w+-]++(?:{OBFUSCATED_DOT}[\w+-]++)*+ ?\Z", re.I
)
CANDIDATE_PATTERNS = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])", re.I | re.A
    ),
    "iban": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    "address": re.compile(r"[0-9](?<!\w.)[0-9]{0,4}(?: [A-Z][a-z]{1,20}){2,4}"),
}
NUMBER = re.compile(r"[0-9]++(?:(?:[ ./-]| ?\(|\)[ -]?)[0-9]++)*+")
DIGITS = re.compile(r"[0-9]+")
MAX_DIGIT_GROUPS = 6
# Allowed (digit count, digit group count) ranges for each numeric PII kind.
NUMBER_SIZES = {
    "phone": (range(7, 16), range(1, 7)),
    "card": (range(13, 20), range(1, 6)),
    "national_id": (range(9, 12), range(1, 4)),
    "birth_date": (range(6, 9), range(3, 4)),
}

CONTEXT_CHARS = 48
WORD = re.compile(r"[^\W\d_]+")
# Context keywords for each PII kind in English, French, German and Spanish, plus keywords for non-PII numbers.
CUES = {
    "email": "email mail write contact reach courriel écrivez kontakt correo escribe",
    "ip": "ip ipv address host client server login adresse dirección",
    "card": "card visa mastercard amex credit debit carte karte kreditkarte tarjeta",
    "phone": "phone tel telephone call mobile cell fax téléphone appelez telefon handy teléfono móvil llame",
    "national_id": "ssn social security passport taxpayer passeport ausweis steuernummer pasaporte dni",
    "iban": "iban account bank transfer compte konto cuenta",
    "birth_date": "born birth birthday dob né née naissance geboren geburtsdatum nacido nacida nacimiento",
    "address": "address lives live resides home deliver ship",
    "harmless": "order invoice isbn version serial tracking part item total price page build score ref published "
    "updated timestamp token key ratio commande facture rechnung bestellung pedido factura",
}
CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
STREET_WORDS = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Blvd",
    "Court",
    "Way",
)
NEIGHBOUR_CLASSES = (" \n\t", "0123456789", ".,;!?", ":=#", "-/", "$€£%", "()[]", "\"'")
FEATURE_COUNT = 28


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield every span that may be PII but can't be confirmed by its format alone."""
    for domain in OBFUSCATED_DOMAIN.finditer(text):
        if mailbox := OBFUSCATED_MAILBOX.search(
            text, max(domain.start() - 80, 0), domain.start()
        ):
            yield Span("email", mailbox.start(), domain.end())
    for kind, pattern in CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text) if kind != "ip" or ":" in text else ():
            ends = [
                match.start() + space.start() for space in re.finditer(" ", match[0])
            ][2:] + [match.end()]
            yield from (Span(kind, match.start(), end) for end in ends[-3:])
    for number in NUMBER.finditer(text):
        yield from _number_windows(
            text, [group.span() for group in DIGITS.finditer(text, *number.span())]
        )


def features(text: str, span: Span) -> list[float]:
    """Build a feature vector from the span's format, adjacent characters and word distance to context keywords."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    groups = DIGITS.findall(value)
    sizes = [len(group) for group in groups] or [0]
    words_before = WORD.findall(before.lower())[::-1]
    words_after = WORD.findall(after.lower())
    return [
        KINDS.index(span.kind),
        _is_well_formed(span.kind, value, groups),
        len(value),
        sum(sizes),
        len(groups),
        sizes[0],
        sizes[len(sizes) // 2],
        sizes[-1],
        max(sizes),
        min(sizes),
        int(groups[0][0]) if groups else -1,
        *(value.count(separator) for separator in " -./+"),
        sum(map(value.count, "([{")),
        abs(value.count("(") - value.count(")")),
        value.lower().count("dot"),
        *(
            _neighbour_class(character)
            for character in before[-2:].rjust(2) + after[:2].ljust(2)
        ),
        _cue_distance(words_before, CUE_WORDS[span.kind]),
        _cue_distance(words_after, CUE_WORDS[span.kind]),
        _cue_distance(words_before, CUE_WORDS["harmless"]),
        len(DIGITS.findall(before[-16:])),
        value.count("@"),
    ]


def _number_windows(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield a span for each window of consecutive digit groups and each PII kind whose size limits it meets."""
    for first_index, (start, first_end) in enumerate(groups):
        if (
            text.endswith("+", 0, start)
            or text.endswith("(", 0, start)
            and text.startswith(")", first_end)
        ):
            start -= 1
        digit_count = 0
        for group_count, (group_start, end) in enumerate(
            groups[first_index : first_index + MAX_DIGIT_GROUPS], 1
        ):
            digit_count += end - group_start
            for kind, (digit_range, group_range) in NUMBER_SIZES.items():
                if digit_count in digit_range and group_count in group_range:
                    yield Span(kind, start, end)


def _is_well_formed(kind: str, value: str, groups: list[str]) -> bool:
    sizes = [len(group) for group in groups]
    match kind:
        case "card":
            return passes_luhn("".join(groups))
        case "iban":
            return iban_remainder(value) == 1
        case "phone":
            return (
                sizes[-3:] == [3, 3, 4]
                and sizes[:-3] in ([], [1])
                or sizes == [2] * 5
                and value[0] == "0"
            )
        case "national_id":
            return sizes == [3, 2, 4] and all(map(int, groups))
        case "birth_date":
            low, middle, high = sorted(map(int, groups))
            return 1 <= low <= 12 and middle <= 31 and 1900 <= high <= 2100
        case "address":
            return value.rpartition(" ")[2] in STREET_WORDS
        case "ip":
            return _is_ip_address(value)
    return value[-2:].isalpha()


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _neighbour_class(character: str) -> int:
    matching_classes = (
        index for index, members in enumerate(NEIGHBOUR_CLASSES) if character in members
    )
    return -1 if character.isalpha() else next(matching_classes, len(NEIGHBOUR_CLASSES))


def _cue_distance(words: list[str], keywords: frozenset[str]) -> int:
    return next(
        (distance for distance, word in enumerate(words[:6]) if word in keywords), 6
    )
