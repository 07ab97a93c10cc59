"""A small synthetic PII training set for users without labelled data of their own.

All values are generated from templates. The tagger uses only word shapes and a few cue words, so
synthetic values work as well as real ones. Add rows from your own corpus to cover more formats.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string, start:long, end:long>>"

# Value formats per slot: 9 is a digit, A an uppercase letter, w a word, W a capitalised word,
# h a long hexadecimal number, k a long key, K a cloud access key and p a password. Text in <>
# is literal.
_SLOT_FORMATS = {
    "name": ("W W",),
    "surname": ("W", "W W"),
    "phone_number": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+9 (999) 999-9999",
    ),
    "dialled_number": ("999-9999", "9999999999", "999 9999 9999", "9999 999999"),
    "spelled_email": (
        "w <at> w <dot com>",
        "w.w <[at]> w <[dot] org>",
        "w <(at)> w <(dot) net>",
    ),
    "secret": ("h", "h", "k", "w_k", "p", "w999"),
    "access_key": ("K",),
    "national_id": ("999-99-9999",),
    "iban": (
        "AA99 9999 9999 9999 9999 99",
        "AA99" + "9" * 18,
        "AA99 AAAA 9999 9999 9999 99",
    ),
    "birth_date": ("9999-99-99", "99/99/9999", "99.99.9999", "9 W 9999", "W 99, 9999"),
    "address": ("99 W <Street>", "999 W W <Road>", "9 W <Lane>", "9999 W <Avenue>"),
    "date": ("9999-99-99", "99/99/9999", "99.99.9999", "9 W 9999", "W 99, 9999"),
    "digest": ("h",),
    "heading": ("W " * 20 + "W", "W W W", "W W", "W. W. W.", "W w W W"),
    "letter": ("A.", "W. A. W", "A. A.", "A W", "w. A.\nW"),
    "words": ("w", "w", "W", "w w", "w. W", "w.w"),
    "number": (
        *("9" * digits for digits in (1, 2, 3, 4, 6, 10, 13, 16, 16)),
        *(
            "9.9",
            "9.9.99",
            "99.99",
            "9,999",
            "99:99",
            "9999-9999",
            "99-99",
            "999-9-99-999999-9",
        ),
        *(
            "999.999.99.999",
            "99.999.999.99",
            "AA-999999",
            "AA AA-AA 9.9",
            "w9",
            "w.99@w9.w.w",
        ),
    ),
}
# Entity label for each slot. Unlisted slots are hard negatives: either non-PII values or values
# handled by the regex patterns.
_SLOT_TO_KIND = {
    "surname": "name",
    "access_key": "secret",
    "dialled_number": "phone_number",
    **{slot: slot for slot in ("name", "phone_number", "spelled_email", "secret")},
    **{slot: slot for slot in ("national_id", "iban", "birth_date", "address")},
}
_PHRASE_TEMPLATES = (
    *(
        "Mr. {surname}",
        "Mrs {surname}",
        "Dr. {surname}",
        "my name is {name}",
        "Name: {name}",
    ),
    *("Regards, {name}", "signed by {name}"),
    *(
        "{phone_number}",
        "{phone_number}",
        "call {phone_number}",
        "Phone: {dialled_number}",
    ),
    *("tel. {dialled_number}", "{spelled_email}", "{spelled_email}"),
    *(
        'token = "{secret}"',
        "password: {secret}",
        "API_KEY={secret}",
        "'secret': '{secret}'",
    ),
    *("Bearer {secret}", "the password is {secret}", "{access_key}", "{access_key}"),
    *("password={secret}", "secret={secret}"),
    *("{national_id}", "{national_id}", "SSN: {national_id}", "{iban}", "IBAN {iban}"),
    *("was born on {birth_date}", "born {birth_date}", "DOB: {birth_date}"),
    *("date of birth {birth_date}", "{address}", "lives at {address}"),
    *(
        "{number}",
        "{number}",
        "{number} {number}",
        "order {number}",
        "Version {number}",
    ),
    *(
        "at {number}",
        "{date}",
        "on {date}",
        "commit {digest}",
        'sha256 = "{digest}"',
        "{digest}",
    ),
    *(
        "{words} at {words}",
        "at {words} at {words}",
        "At {words}",
        "at at at at",
        "at. {words}",
    ),
    *(
        "a dot",
        "the key",
        "call",
        "a token",
        "the name of",
        "born",
        "net",
        "the road at",
    ),
    *("{heading}", "{heading}", "{heading}", "{letter}", "{letter}"),
)
_TRAILING_PUNCTUATION = ("",) * 14 + (
    ",",
    ",",
    ".",
    ".",
    ".\n",
    ":",
    "?",
    "!!",
    "*",
    "#",
    "%",
    "&",
    "$",
)
_BASE32 = string.ascii_uppercase + "234567"
_FORMAT_TOKEN = re.compile(r"<([^>]*)>|.")


def generate_seed_examples(
    spark: SparkSession, count: int = 1200, seed: int = 7
) -> DataFrame:
    """Generate ``count`` sentences with labelled ``spans``, each one phrase within filler words."""
    rng = random.Random(seed)
    rows = [
        _generate_example(_PHRASE_TEMPLATES[i % len(_PHRASE_TEMPLATES)], rng)
        for i in range(count)
    ]
    return spark.createDataFrame(rows, EXAMPLES_SCHEMA)


def _generate_example(
    template: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = _generate_filler(rng), []
    for literal, slot, _, _ in string.Formatter().parse(template):
        text += literal
        value = _value(rng.choice(_SLOT_FORMATS[slot]), rng) if slot else ""
        if slot in _SLOT_TO_KIND:
            spans.append((_SLOT_TO_KIND[slot], len(text), len(text) + len(value)))
        text += value
    punctuation = rng.choice(_TRAILING_PUNCTUATION)
    suffix = _generate_filler(rng).rstrip()
    text += (
        f"{punctuation} {suffix if punctuation else suffix[:1].lower() + suffix[1:]}"
    )
    use_uppercase = rng.random() < 0.15 and not any(
        kind == "name" for kind, _, _ in spans
    )
    return text.upper() if use_uppercase else text, spans


def _generate_filler(rng: random.Random) -> str:
    formats = rng.choices(
        ("w", "W", "w-w", "w.w"), (12, 3, 0.2, 0.2), k=rng.randrange(8)
    )
    return "".join(
        f"{_value(fmt, rng)}{rng.choice(_TRAILING_PUNCTUATION)} " for fmt in formats
    )


def _value(fmt: str, rng: random.Random) -> str:
    def generate_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    generators = {
        "9": lambda: generate_string(string.digits, 1),
        "A": lambda: generate_string(string.ascii_uppercase, 1),
        "w": lambda: generate_string(string.ascii_lowercase, 4, 6, 9),
        "W": lambda: generate_string(string.ascii_lowercase, 4, 6, 9).title(),
        "h": lambda: generate_string("0123456789abcdef", 16, 20, 24, 32, 40, 64),
        "k": lambda: generate_string(
            string.ascii_letters + string.digits * 2, 20, 28, 36
        ),
        "K": lambda: generate_string(string.ascii_uppercase, 4)
        + generate_string(_BASE32, 15)
        + generate_string("234567", 1),
        "p": lambda: generate_string(string.ascii_letters, 6, 9)
        + generate_string(string.digits, 2, 4),
    }
    return _FORMAT_TOKEN.sub(
        lambda match: match[1] or generators.get(match[0], lambda: match[0])(), fmt
    )
