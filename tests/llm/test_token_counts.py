import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakescope.llm import queries
from lakescope.llm.token_counts import count_tokens
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import documents, make_edge_case_documents

FRAGMENTS = [
    *[
        "it's",
        "I'LL",
        "12",
        "3.5",
        "Σ",
        "İ",
        "é",
        "e\u0301",
        "\u0301",
        "漢",
        "🙂",
        "'",
        "!?",
        "▁",
        "\x1c",
        "word",
    ],
    *[" ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", ".", ","],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<s>"],
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, rows):
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    else:
        tokenizer = Tokenizer.from_file(tokenizer_file(name))

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False)

    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("name", "common"),
    [
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 20),
        ("piece_bpe_32k.model", 100_000),
    ],
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name, common):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))) for i in range(900)
    ]
    rows += [*make_edge_case_documents(), (0, "another text under a used id")]
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer_file(name), common),
        reference_token_counts(name, rows),
    )


def test_empty_table(spark):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_file(queries.TOKENIZER_FILE)
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tokenizer file"):
        count_tokens(documents(spark, []), tokenizer_file("byte_bpe_50k.tiktoken"))


def test_token_counts_query(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(queries.TOKENIZER_FILE, rows)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
