"""Synthetic documents for testing the corpus operators."""

import os
import random
import string
from pathlib import Path

import pytest

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "ÉCOLE école İstanbul ΟΔΟΣ é 日本語 😀 “quoted” a b c d \x00 \x1f",
    "line\r\nline\r\n\n\nline\n",
]


def make_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_revisions(seed, count, n_lines=8):
    """Return a synthetic multiline article and revisions that each add one word to one line."""
    lines = [make_text(f"{seed} {i}", 40) for i in range(n_lines)]
    return [
        "\n".join(
            f"v{n} {line}" if n and i == n % n_lines else line
            for i, line in enumerate(lines)
        )
        for n in range(count)
    ]


def make_document(doc_id, text, lang="en", source="site"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark, texts):
    """Build a DataFrame from ``make_document`` rows or raw texts (using their index as doc_id)."""
    rows = [
        x if isinstance(x, dict) else make_document(i, x) for i, x in enumerate(texts)
    ]
    return frame(spark, DOCUMENT_SCHEMA, rows).coalesce(2)


def with_extra_columns(df, *names):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_by_doc_id(df, *columns):
    """Collect values ordered by doc_id: scalars for one column, tuples for multiple columns."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def get_tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the public tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))
