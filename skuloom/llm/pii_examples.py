"""Synthetic labelled training data for the default PII tagger.

Names and surrounding words are generated from random syllables, so the tagger can learn only from
token shapes and context keywords, and generalizes to text with unseen vocabulary.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template placeholders: 9 = digit, A = uppercase letter, h = hex digit, x = alphanumeric character,
# w = word, W = capitalized word. Text in braces is literal, with alternatives separated by "|".
_PII_TEMPLATES = {
    "email": (
        "w@w.{com|org|net}",
        "w.w@w.{de|fr|es}",
        "w.99@w9.w.{com|org}",
        "W_w@w-w.{io}",
    ),
    "ip": ("199.99.9.199", "99.199.199.99", "199.199.99.9", "9.99.99.199"),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99-999-9999999",
        "+99999999999",
    ),
    "local_phone": ("(999) 999-9999", "999-999-9999", "999.999.9999", "09 99 99 99 99"),
    "spelled_email": (
        "w {[at]|(at)} w {[dot]|(dot)} {com|org|net|de}",
        "w.w{[at]|(at)}w.{com|org|net|de}",
    ),
    "person": ("W W", "W W", "W W", "W A. W", "W W-W", "W"),
    "address": (
        "99 W {Street|Avenue|Road|Lane|Drive}",
        "999 W W {Street|Avenue|Road|Boulevard}",
    ),
    "national_id": ("999-99-9999",),
    "iban": ("AA99 9999 9999 9999 9999 99", "AA99 AAAA 9999 9999 9999 99"),
    "birth_date": ("99/99/1999", "1999-99-99", "99.99.1999"),
    "secret": ("h" * 32, "h" * 40, "h" * 64, "x" * 24, "x" * 40),
}

# Text surrounding a PII value. Types recognizable by format alone also appear without context.
_CONTEXT_TEMPLATES = {
    "email": ("{}", "{}", "Email: {}", "write to {}", "<{}>"),
    "ip": ("{}", "{}", "IP {}", "from {}"),
    "card": ("{}", "{}", "card {}", "Card number: {}"),
    "phone": ("{}", "{}", "call {}", "Tel. {}", "Phone: {}"),
    "local_phone": ("{}", "call {}", "Tel. {}", "Phone: {}", "call me at {}"),
    "spelled_email": ("{}", "Email: {}", "write to {}"),
    "person": (
        "Mr. {}",
        "Mrs. {}",
        "Ms {}",
        "Dr. {}",
        "Dear {}",
        "my name is {}",
        "Name: {}",
    )
    + ("Herr {}", "Frau {}", "Madame {}", "Monsieur {}", "Señor {}", "Señora {}"),
    "address": ("{}", "lives at {}", "Address: {}"),
    "national_id": ("{}", "SSN {}", "social security number is {}"),
    "iban": ("{}", "IBAN {}", "account {}"),
    "birth_date": (
        "born {}",
        "born on {}",
        "DOB: {}",
        "date of birth: {}",
        "geboren am {}",
    ),
    "secret": (
        'token = "{}"',
        "api_key: {}",
        "password={}",
        "secret = '{}'",
        "Bearer {}",
    ),
}

# Hard negatives: non-PII values that resemble PII or follow the same context keywords.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "{version|release} 9.9.99",
        "9.9.",
        "9.",
        "{in} 1999",
        "1999-1999",
        "99:99",
        "$9,999.99",
    ),
    *(
        "{on|since|until} 99/99/1999",
        "{on|since} 1999-99-99",
        "{am} 99.99.1999",
        "99 %",
        "999 w",
    ),
    *(
        "{ISBN} 999-9-99-999999-9",
        "{order|invoice} 99999999",
        "{https://}w.{com|org}/w",
        "(999)",
    ),
    *(
        "{commit|checksum|sha1:} " + "h" * 40,
        "w " + "h" * 32,
        "W W",
        "W W W",
        "AA AA-AA 9.9",
    ),
    *("{the name is|Dear|call|the token|a secret|born in|at|the Street} w", "99 W w"),
    *("www", "wwww"),
)
_SYLLABLES = (
    "a an be ch de en er es é in ka la mo ne on ou re sch st th tion ü ver ñ".split()
)
_STOP_WORDS = "the of and to in is at on my me from by for a am de la und".split()
_PLACEHOLDER_CHARSETS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "x": string.ascii_letters + string.digits * 2,
}


def generate_training_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` labelled with PII ``spans`` (kind, start, end).

    The result can be extended with your own examples.
    """
    rng = Random(seed)
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    schema = pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])
    rows = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(rng: Random) -> dict:
    style = rng.choice([*["plain"] * 7, "shouted", "titled", "decorated"])
    text, spans = _generate_prose(rng, style), []
    if rng.random() < 0.5:
        text += f"{_fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))} {_generate_prose(rng, style)}"
    if rng.random() < 0.1:
        # Teach the tagger that repeating a context keyword does not make PII more likely.
        text += f"{rng.choice(_STOP_WORDS + ['at', 'At', 'dot'] * 5)} " * rng.randint(
            2, 8
        )
    if rng.random() < 0.75:
        kind = rng.choice([*_PII_TEMPLATES, "person", "person"])
        prefix, suffix = rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}")
        value = _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
        start = len(text + prefix)
        spans.append({"kind": kind, "start": start, "end": start + len(value)})
        ending = rng.choice(
            [".", ",", "!!", "***", f" {_generate_word(rng)}", " and", " is"]
        )
        trailing_text = (
            f"{ending} {_generate_prose(rng, style)}" if rng.random() < 0.9 else ""
        )
        text += prefix + value + suffix + trailing_text
    return {"text": text.rstrip(), "spans": spans}


def _fill_template(rng: Random, template: str) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[1]:
            return rng.choice(match[1].split("|"))
        if match[0] in _PLACEHOLDER_CHARSETS:
            return rng.choice(_PLACEHOLDER_CHARSETS[match[0]])
        return (
            _generate_word(rng)
            if match[0] == "w"
            else _generate_word(rng, least=2).capitalize()
        )

    return re.sub(r"\{(.*?)}|[9AhxwW]", replace_placeholder, template)


def _generate_word(rng: Random, least: int = 1) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(least, 4)))


def _generate_prose(rng: Random, style: str) -> str:
    text = ""
    for _ in range(rng.randint(0, 6)):
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else _generate_word(rng)
        if style == "titled" or text.endswith(". ") or rng.random() < 0.1:
            word = word.capitalize()
        separators = (
            ("!!", " |", "###", "$$$", "&&&", "%%%")
            if style == "decorated"
            else ".,    "
        )
        text += f"{word.upper() if style == 'shouted' else word}{rng.choice(separators).rstrip()} "
    return text
