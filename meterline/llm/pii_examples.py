"""Generate training data from an unlabelled corpus by adding synthetic PII and hard negatives to excerpts."""

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from meterline.llm.pii_patterns import find_pattern_spans
from meterline.llm.tagger import Example, Span

# In a template, <d3> expands to three random digits and <l2-8> to between two and eight lowercase letters.
_ALPHABETS = {
    "d": digits,
    "l": ascii_lowercase,
    "u": ascii_uppercase,
    "x": digits + "abcdef",
    "X": digits + "ABCDEF",
    "U": ascii_uppercase + digits,
    "w": ascii_letters + digits,
}
_FIELD = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Common formats for each PII kind. Braces mark the labelled span when it is only part of the template.
PII_TEMPLATES = {
    "email": (
        "<l3-10>@<l3-9>.<l2-3>",
        "<l1-8>.<l2-9>@<l3-8>.<l2-7>.<l2-3>",
        "<l2-8><d1-4>@<l3-8><d0-1>.<l2-3>",
        "<u1><l2-8>_<w2-6>@<l3-7>-<l2-5>.<l2-3>",
        "<l3-9>[at]<l3-9>[dot]<l2-3>",
        "<l3-9>(at)<l3-9>.<l2-3>",
    ),
    "ip": (
        "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
        "<x4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>",
        "<x4>:<x3>::<x2-4>:<x4>",
    ),
    "card": (
        "<d15-16>",
        "<d4> <d4> <d4> <d4>",
        "<d4>-<d4>-<d4>-<d4>",
        "<d4> <d6> <d5>",
    ),
    "phone": (
        "+<d1> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
        "+<d10-12>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "0<d2-4>/<d6-8>",
    ),
    "account": ("<d3>-<d2>-<d4>", "<u2><d18-22>", "<u2><d2> <d4> <d4> <d4> <d4> <d2>"),
    "secret": (
        "<x32-40>",
        "<w24-40>",
        "<u4><U16>",
        "<l2-4>_<w20-32>",
        "password={<w8-16>}",
        "<l3-8>={<x16-32>}",
        '<l3-8> = "{<x24-40>}"',
        '<u3-8> = "{<X24-40>}"',
    ),
}
# Hard negatives: numbers, dates, prices, versions, identifiers and URLs that are not PII.
NON_PII_TEMPLATES = (
    "<d1-7>",
    "<d1-3>.<d1-4>",
    "<d1-3>,<d3>,<d3>",
    "$<d1-4>.<d2>",
    "<d1-2>%",
    "20<d2>-<d2>-<d2>",
    "<d2>.<d2>.20<d2>",
    "<d1-2>/<d1-2>/19<d2>",
    "19<d2>-20<d2>",
    "(<d4>)",
    "<d2>:<d2>:<d2>",
    "v<d1>.<d1-2>.<d1-2>",
    "<u2-5>-<u0-3><d0-3> <d1>.<d1>",
    "<u3-14> <u2-9> <u3-20>",
    "<l3-7><d1-3>",
    "<l12-30>",
    "<l1-6>=<d1-3>",
    "https://<l3-9>.<l2-3>/<l2-8>",
)
_PII_FRACTION = 0.6
_NON_PII_FRACTION = 0.25
_TRAILING_PUNCTUATION = ("", "", "", "", ".", ",", "!", ";")


def _template_to_regex(shape: str) -> str:
    def field_to_regex(field: re.Match) -> str:
        return f"[{_ALPHABETS[field[1]]}]{{{field[2]},{field[3] or field[2]}}}"

    return _FIELD.sub(field_to_regex, re.escape(shape))


_PATTERNS_BY_KIND = {
    kind: re.compile("|".join(map(_template_to_regex, templates)))
    for kind, templates in PII_TEMPLATES.items()
}


def match_pii_kinds(value: str) -> list[str]:
    """Return the PII kinds with a template that fully matches `value`."""
    return [
        kind for kind, pattern in _PATTERNS_BY_KIND.items() if pattern.fullmatch(value)
    ]


def generate_labelled_examples(
    excerpts: Sequence[str], *, count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` examples, each an excerpt optionally followed by synthetic PII or a hard negative.

    Pattern matches in the excerpts themselves are also labelled.
    """
    rng, examples = Random(seed), []

    def fill_field(field: re.Match) -> str:
        length = rng.randint(int(field[2]), int(field[3] or field[2]))
        return "".join(rng.choices(_ALPHABETS[field[1]], k=length))

    for i in range(count):
        text = excerpts[i % len(excerpts)] if excerpts else ""
        spans = find_pattern_spans(text)
        draw = rng.random()
        if draw < _PII_FRACTION:
            kind = rng.choice(list(PII_TEMPLATES))
            synthetic = _FIELD.sub(fill_field, rng.choice(PII_TEMPLATES[kind]))
            prefix, value, suffix = (
                re.split("[{}]", synthetic) if "{" in synthetic else ("", synthetic, "")
            )
            text = f"{text} {prefix}"
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice(_TRAILING_PUNCTUATION)
        elif draw < _PII_FRACTION + _NON_PII_FRACTION:
            text += (
                " "
                + _FIELD.sub(fill_field, rng.choice(NON_PII_TEMPLATES))
                + rng.choice(_TRAILING_PUNCTUATION)
            )
        examples.append((text, spans))
    return examples
