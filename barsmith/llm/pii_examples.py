"""Synthetic sentences for training a PII tagger without real personal data.

Each sentence mixes synthetic entities and hard negatives (non-PII look-alikes) with filler words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from barsmith.llm.pii_features import TITLES
from barsmith.llm.pii_patterns import Span, luhn_sum

# Template syntax: # is a digit, {a|b} is a choice, and <name> is filled by ``_fill_placeholder``.
_DATE = "{<day>/<day>/<year>|<year>-##-##|<day>.<day>.<year>|<day> <Word> <year>}"
_EMAIL_LOCAL_PART = (
    "{<word>|<word>.<word>|<word>##|<word>.##|<word>_<word>|<Word>.<Word>}"
)
_TLD = "{com|org|net|edu|de|fr|es|io}"
# For each entity kind, pairs of (prefix template, entity template).
_ENTITIES = {
    "email": [
        ("", f"{_EMAIL_LOCAL_PART}@{{<word>|<word>#.<word>|<word>-<word>}}.{_TLD}"),
        (
            "",
            f"{_EMAIL_LOCAL_PART}{{ [at] | (at) |[at]|(at)}}<word>{{ [dot] | (dot) |[dot]|.}}{_TLD}",
        ),
    ],
    "ip": [
        ("", "<byte>.<byte>.<byte>.<byte>"),
        (
            "",
            "{2001|2a02|fe80}:<hex>:{<hex>:<hex>:<hex>:<hex>:<hex>|:<hex>|<hex>:}:<hex>",
        ),
    ],
    "card": [("", "<card>")],
    "phone": [
        ("", "{|+1 |1-}{(###) ###-####|###-###-####|###.###.####}"),
        ("", "+{## ## #### ####|## ### #######|###########|## # ## ## ## ##}"),
        (
            "{Tel|tel|Phone|phone|call|Fax|mobile}{: |. | }",
            "{##########|### ### ####|###-####}",
        ),
    ],
    "ssn": [("{|SSN |SSN: }", "###-##-####")],
    "iban": [
        (
            "{|IBAN |IBAN: }",
            "{DE|FR|ES|NL|GB}##{ #### #### #### #### ##|##################}",
        )
    ],
    "name": [
        (f"{{{'|'.join(TITLES)}}}{{. | }}", "{<Word>|<Word> <Word>}"),
        ("{my name is |My name is |Name: |name: }", "{<Word>|<Word> <Word>}"),
    ],
    "address": [
        (
            "",
            "{#|##|###|####} {<Word>|<Word> <Word>} {Street|St|Road|Avenue|Lane|Drive}",
        )
    ],
    "birthdate": [("{born |born on |Born |DOB: |DOB |date of birth: }", _DATE)],
}
_HARD_NEGATIVES = (
    f"{{|on |since |date: }}{_DATE}",
    "{#|##|###|####|#####|#######|##########|############}",
    "{$|€|}{#.##|##.#|#,###|###,###|#,###,###.##|# ###|##%|##:##|##:##:##}",
    "{Version |v|section |}{#.#|#.#.#|##.#.##}",
    "{<year>-<year>|###-###|(<year>)|(#)|#.|[##]|#/#|ISBN 978-#-##-######-#}",
    "{# ## ### #|## ## ## ##|<year> <year>|#.## #.## #.##|<year> <Word> <Word>|## <Word>}",
    "{<byte>.3##.<byte>.<byte>|9##.<byte>.<byte>.<byte>|<byte>.<byte>.<byte>.4##}",
    "<not_card>",
    "{@<word>|<word> @ #.##|<word>#|<hex>|name <word>|the name of}",
    """{<digest>|<word> = "<digest>"|<DIGEST>|<hex><hex>-<hex>-<hex>-<hex>-<hex><hex>}""",
)
ENTITY_KINDS = tuple(_ENTITIES)

_STOP_WORDS = (
    "the a of and to in is on at for with from by or der die und de la le et".split()
)


def generate_synthetic_examples(seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield an infinite stream of sentences with their labelled entity spans."""
    rng = Random(seed)
    while True:
        text = _generate_filler_text(rng, rng.randrange(4))
        spans = []
        for _ in range(2):
            if rng.random() < 0.55:
                kind = rng.choice(ENTITY_KINDS)
                prefix, entity = (
                    _expand_template(template, rng)
                    for template in rng.choice(_ENTITIES[kind])
                )
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
                text += prefix + entity
            else:
                text += _expand_template(rng.choice(_HARD_NEGATIVES), rng)
            text += _expand_template("{ <word> | <word> |, |. |; |! |) |\n}", rng)
            text += _generate_filler_text(rng, rng.randrange(3))
        yield text, spans


def _generate_filler_text(rng: Random, num_words: int) -> str:
    return _expand_template(
        "{<word>|<Word>|<common>}{ | | | |, |. |: }" * num_words, rng
    )


def _expand_template(template: str, rng: Random) -> str:
    resolved = re.sub(
        r"\{([^}]*)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(
        r"#|<(\w+)>", lambda match: _fill_placeholder(match[1], rng), resolved
    )


def _fill_placeholder(name: str | None, rng: Random) -> str:
    match name:
        case "word" | "Word":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            return word.title() if name == "Word" else word
        case "common":
            return rng.choice(_STOP_WORDS)
        case "hex":
            return f"{rng.getrandbits(16):x}"
        case "digest" | "DIGEST":
            digest = rng.randbytes(rng.choice([4, 8, 16, 20, 32])).hex()
            return digest.upper() if name == "DIGEST" else digest
        case "card" | "not_card":
            payload = "".join(rng.choices(string.digits, k=15))
            checksum_offset = 0 if name == "card" else rng.randint(1, 9)
            digits = payload + str(
                (checksum_offset - luhn_sum(payload, shifted=True)) % 10
            )
            return rng.choice(["", "", " ", "-", "."]).join(re.findall("....", digits))
    limits = {None: (0, 9), "day": (1, 28), "byte": (0, 255), "year": (1930, 2030)}
    return str(rng.randint(*limits[name]))
