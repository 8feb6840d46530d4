import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lakescope.llm import queries
from lakescope.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)


def brute_force_jaccard(rows, shingle_size, threshold):
    exact_threshold = Fraction(str(threshold))
    shingle_sets = []
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        offsets = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        if doc_id is not None:
            shingle_sets.append(
                (doc_id, {tuple(tokens[i : i + shingle_size]) for i in offsets})
            )
    component_ids, degrees = {doc_id: doc_id for doc_id, _ in shingle_sets}, Counter()
    for (i, (id_a, a)), (j, (id_b, b)) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 0.1 + min(len(a), len(b)) >= threshold * max(len(a), len(b))
            and len(a & b) >= exact_threshold * len(a | b)
        ):
            degrees.update([i, j])
            min_id, max_id = sorted([component_ids[id_a], component_ids[id_b]])
            if min_id != max_id:
                component_ids = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in component_ids.items()
                }
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[i])
        for i, (doc_id, shingles) in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_matches_brute_force_across_blocks_and_tiles(spark, words, threshold):
    rng = random.Random(words)
    passage = generate_text(1, 120)
    texts = [apply_random_edits(passage, rng.randrange(5), seed) for seed in range(120)]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(40))}" for seed in range(40)
    ]
    texts += [
        generate_text(seed, rng.randrange(12), vocabulary=4) for seed in range(100)
    ]
    edit_chain = [generate_text(2, 200)]
    for seed in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    texts += [
        *edit_chain,
        passage.upper(),
        apply_random_edits(generate_text(0, 60_000), 50, 0),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -50), *make_edge_case_documents()]
    joined_df = jaccard_join(
        documents(spark, rows), words, threshold, tile_sets=16, block_bytes=20_000
    )
    assert_same_rows(joined_df, brute_force_jaccard(rows, words, threshold))


@pytest.mark.parametrize("tile_sets", [500, 2])
def test_matches_similar_sets_with_same_size_and_prefix(spark, tile_sets):
    passage = " ".join(f"u{i}" for i in range(40))
    rows = [(i, f"{passage} ending{i % 6}") for i in range(8)]
    joined_df = jaccard_join(documents(spark, rows), tile_sets=tile_sets)
    assert_same_rows(joined_df, [(i, 37, 0, 7) for i in range(8)])


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = [f"u{i}" for i in range(14)]
    rows = [
        (5, " ".join(words)),
        (7, " ".join(words[:12])),
        (8, " ".join(words[3:])),
        (5, " ".join(words)),
    ]
    rows += [(1, None), (2, None), (3, ""), (None, "no id")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0], rows[2], *rows[4:7]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_tokens(spark, rows):
    assert_same_rows(
        jaccard_join(documents(spark, rows)),
        [(doc_id, 0, doc_id, 0) for doc_id, _ in rows],
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_components(spark, sample_dir),
        brute_force_jaccard(rows, 3, 0.9),
    )


def test_query_matches_isolated_near_duplicate_pairs_at_or_above_threshold(
    spark, tmp_path
):
    # 20 shared words give a shingle Jaccard similarity of 18/20, which meets the threshold; 19 give only 17/19.
    passages = {
        length: " ".join(f"p{length}w{i}" for i in range(length))
        for length in (19, 20, 100)
    }
    rows = [(length, f"{passage} first") for length, passage in passages.items()]
    rows += [
        (-length, f"\t{passage.upper()}\r\nsecond ")
        for length, passage in passages.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.near_duplicate_components(spark, str(tmp_path)),
        [(19, 18, 19, 0), (-19, 18, -19, 0)]
        + [(20, 19, -20, 1), (-20, 19, -20, 1)]
        + [(100, 99, -100, 1), (-100, 99, -100, 1)],
    )
