"""Synthetic annotated texts for training when no labelled data is available. All values are randomly generated."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from flatstar.llm.pii.candidates import CUES, STREET_WORDS
from flatstar.llm.pii.formats import (
    KINDS,
    Span,
    find_base_spans,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from flatstar.sources.scratch import materialize

ANNOTATED_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"

# Mask placeholders: # is a digit, N a digit from 2 to 9, H a hexadecimal digit, W a word and C a capitalised word;
# D, M and Y are a day, a month and a year, and S is a street suffix.
# Formats that are PII regardless of context:
UNAMBIGUOUS_MASKS = {
    "email": (
        "W [at] W [dot] com",
        "W(at)W.org",
        "W at W dot com",
        "W dot W at W dot net",
        "W.W[at]W.de",
        "W @ W.com",
    )
    + (
        "Wé.##@W#.W.com",
        "Wü@W.de",
        "W {at} W {dot} fr",
        "W.## (at) W (dot) W (dot) es",
    ),
    "ip": (
        "2001:db8:HHHH:HHH:HHHH:HHHH:HH:HHHH",
        "2001:db8::HHHH:HHH",
        "fe80::HHHH:HHff:feHH:HHHH",
        "2a0H:HHH:HH::H",
    ),
    "card": (
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
        "#" * 16,
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N ## ## ## ##",
        "(0##) N##-####",
    )
    + (
        "(N##)N##-####",
        "0N.##.##.##.##",
        "+N# ### ####",
        "+1 (###) N##-####",
        "+1 N##-N##-####",
        "+N# ## #### ####",
    ),
    "national_id": ("N##-N#-N###",),
    "iban": (
        "de00 #### #### #### #### ##",
        "fr00#######################",
        "pl00 #### #### #### #### #### ####",
    )
    + ("gb00 barx #### #### #### ##", "at00################"),
    "birth_date": (),
    "address": ("N# C S", "N### C C S", "N## C S", "N C S"),
}
# Formats that are PII only when preceded by a context cue:
AMBIGUOUS_MASKS = {
    "card": ("4############",),
    "phone": (
        "N#########",
        "N##-####",
        "0## #######",
        "0#### ######",
        "N## ### ###",
        "0##/#######",
        "N## N## ####",
    ),
    "national_id": ("N########", "N## ## ####", "N##########"),
    "birth_date": ("D.M.Y", "M/D/Y", "Y-M-D", "D/M/Y"),
}
# Hard negatives, which only resemble PII:
NON_PII_MASKS = (
    *(
        "978-#-###-#####-#",
        "#.##.###.####",
        "N ### ###",
        "N##.###.###",
        "Y-Y",
        "Y-M-D ##:##:##",
        "1#########",
    ),
    *(
        "################",
        "################ ################",
        "N##.##.###.## ################",
        "############",
    ),
    *(
        "H" * 40,
        "H" * 32,
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "HH:HH:HH:HH:HH:HH",
        "N##.##.###.###",
        "N#.#.##.###",
    ),
    *(
        "## ## ### # ## ####",
        "### ## ## ### ###",
        "Y Y Y Y",
        "#.########",
        "$N######.##",
        "N##-N##",
        "#####-####",
    ),
    *(
        "W at W.com",
        "W at W.W.org",
        "W at #.##",
        "W at W.##",
        "N# C C",
        "Y C C C",
        "#.#. C C",
        "AB## #### #### ####",
    ),
)
# Suffixes appended to values and filler words.
ENDINGS = ("",) * 12 + (
    ".",
    ".",
    ",",
    ",",
    ".\n",
    "!!",
    "***",
    "%%%",
    "###",
    "$$$",
    " |",
    ";",
    "?",
)


def generate_synthetic_texts(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Deterministically generate `count` texts containing labelled PII `spans` and hard negatives."""

    def generate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, *generate_synthetic_text(Random(doc_id)))
                for doc_id in batch["id"].tolist()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "text", "spans"])

    # Materialize so that the downstream task doesn't need a second Python worker.
    return materialize(
        spark.range(count).mapInPandas(generate_batches, ANNOTATED_SCHEMA)
    )


def generate_synthetic_text(rng: Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 4)):
        kind, cue, value = _random_mention(rng)
        opening, closing = rng.choice([("", "")] * 8 + [('"', '"'), ("(", ")")])
        text += _random_filler(rng) + cue + opening
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + closing + rng.choice(ENDINGS) + " "
        if kind and rng.random() < 0.15:
            text += (
                _fill_mask(
                    rng.choice(["M/##", "###", "Y", "N##.##.###.###", "#" * 16]), rng
                )
                + " "
            )
    # Label any hard negative that happens to pass format validation as PII.
    for word in re.finditer(r"\S+", text):
        matches = (
            Span(kind, word.start() + start, word.start() + end)
            for kind, start, end in find_base_spans(word[0])
        )
        spans += [
            span
            for span in matches
            if not any(span.start < end and start < span.end for _, start, end in spans)
        ]
    return text + _random_filler(rng), [span._asdict() for span in spans]


def _random_mention(rng: Random) -> tuple[str | None, str, str]:
    """Return a random (kind, context cue, value) tuple. The kind is None for non-PII values."""
    kind = rng.choice([*KINDS, "card", "phone", "phone"])
    draw = rng.random()
    if draw < 0.4:
        return (
            None,
            _random_cue("harmless", rng) * (draw < 0.12),
            _fill_mask(rng.choice(NON_PII_MASKS), rng),
        )
    mask = rng.choice(UNAMBIGUOUS_MASKS[kind] + 2 * AMBIGUOUS_MASKS.get(kind, ()))
    value = _with_check_digits(kind, _fill_mask(mask, rng))
    if draw < 0.7:
        return kind, _random_cue(kind, rng), value
    return (
        (kind, "", value)
        if mask in UNAMBIGUOUS_MASKS[kind]
        else (None, _random_cue("harmless", rng) * (draw < 0.8), value)
    )


def _random_cue(kind: str, rng: Random) -> str:
    separator = rng.choice(
        [
            " ",
            " ",
            ": ",
            ": ",
            " = ",
            " is ",
            " number ",
            " no. ",
            " me on ",
            " number is ",
        ]
    )
    return rng.choice(CUES[kind].split()) + separator


def _fill_mask(mask: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: _random_word(rng),
        "C": lambda: _random_word(rng).capitalize(),
        "S": lambda: rng.choice(STREET_WORDS),
        "D": lambda: f"{rng.randint(1, 28):02}",
        "M": lambda: f"{rng.randint(1, 12):02}",
        "Y": lambda: str(rng.randint(1930, 2025)),
    }
    return "".join(generators[char]() if char in generators else char for char in mask)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}".upper()
    return value


def _random_filler(rng: Random) -> str:
    words = [_random_word(rng) for _ in range(rng.choice([0, 1, 3, 6, 9, 12]))]
    return "".join(
        rng.choice([word] * 6 + [word.capitalize()]) + rng.choice(ENDINGS) + " "
        for word in words
    )


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )
