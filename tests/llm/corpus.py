"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from tests.helpers import collect_dicts, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """score size copies copy count term group digest prefix block lot host path rule verdict matches clauses
    guess language entry toxic checksum row name target rank component_id cohort pos col _rank""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def generate_text(seed, length, vocabulary=5000):
    """Generate `length` words with a skewed distribution: a few are very frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random word insertions, deletions or substitutions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[position : position + (edit_type > 0)] = [
            f"new{rng.randrange(10**9)}"
        ] * (edit_type < 2)
    return " ".join(words)


def make_edge_case_documents(first_id=1000):
    """Return rows with null, empty, blank, non-ASCII and very long texts, plus duplicates and a row with a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ÄB Äb\u00a0İ ΟΔΟΣ 漢字 🙂 \x00 e\u0301",
        "x" * 3000,
        generate_text(0, 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[0], rows[3], (None, "a text without an id")]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions in the operators."""
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_dicts(df)}
