"""Synthetic text data for tests."""

import random
import re
import string

# Column names that collide with those the operators use internally.
CLASHING_NAMES = (
    "key",
    "row",
    "path",
    "body",
    "score",
    "fingerprint",
    "n_words",
    "segment",
    "_salt",
    "_key_0",
    "a.b",
)

_SYLLABLES = (
    "ta",
    "lo",
    "mi",
    "ren",
    "sho",
    "ku",
    "ve",
    "dan",
    "pi",
    "or",
    "eth",
    "ul",
)


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "One"),
    (905, "Ärger ÄRGER naïve 漢字かな 😀\u00a0x\u2003y\x00z\x85 İ end  \n\n"),
    (906, generate_text(906, 90)),
    (906, generate_text(906, 90)),
    (907, generate_text(1907, 30)),
    (907, generate_text(2907, 30)),
    (None, generate_text(908, 25)),
    (None, None),
    (-(2**63), "12 34 ... #"),
]
