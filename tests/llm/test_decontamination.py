import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakescope.llm import queries
from lakescope.llm.cgk import CgkHasher, best_alignments
from lakescope.llm.decontamination import (
    BenchmarkIndex,
    MatchTolerance,
    drop_contaminated,
    find_leaks,
)
from tests.helpers import assert_same_rows, collect_dicts, read_table_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(pattern, words):
    costs = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[j] + (word != pattern_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_alignment_matches_exact_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(1, 4, (200, 9))
    lengths = rng.integers(1, 10, 200)
    regions = rng.integers(0, 4, (200, 12))
    expected = [
        min_substring_edit_distance(p[:n], r)
        for p, n, r in zip(patterns, lengths, regions)
    ]
    assert best_alignments(patterns, lengths, regions)[0].tolist() == expected


def test_embedding_realigns_after_a_deletion():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 2**64, 61, np.uint64)
    embeddings = CgkHasher.draw(60, 200, rng).embed(
        np.stack([words[:60], words[1:], words[:0:-1]])
    )
    assert (
        (embeddings[..., 0] == embeddings[..., 1]).mean()
        > 0.6
        > 0.05
        > (embeddings[..., 0] == embeddings[..., 2]).mean()
    )


def test_meets_recall_at_edit_limit_without_false_positives(spark):
    rng = random.Random(4)
    items = [(i, generate_text(i, rng.randint(8, 64))) for i in range(60)]
    rows, expected = [], set()
    for doc_id in range(600):
        item_id, item = items[doc_id % len(items)]
        max_edits = len(item.split()) // 5
        leak = apply_random_edits(item, max_edits + 3 * (doc_id >= 480), doc_id)
        prefix = generate_text(-doc_id - 99, rng.randrange(3) * 20)
        suffix = generate_text(9999 + doc_id, rng.randrange(9))
        rows.append((doc_id, f"{prefix} {leak} {suffix}"))
        if (
            edits := min_substring_edit_distance(item.split(), rows[-1][1].split())
        ) <= max_edits:
            expected.add((doc_id, item_id, edits))
    result = collect_dicts(
        find_leaks(documents(spark, rows), documents(spark, items, ITEMS_SCHEMA))
    )
    actual = {
        (row["doc_id"], match["item_id"], match["edits"])
        for row in result
        for match in row["matches"]
    }
    assert actual <= expected and len(actual) >= MatchTolerance().recall * len(expected)


def test_scripts_without_spaces_are_compared_by_character():
    index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": ["奥地利的首都叫什么名字"]}), MatchTolerance()
    )
    actual = index.search(
        pa.array(["请问奥地利的首都叫什么名称呢", "首都"])
    ).to_pylist()
    assert [[match["edits"] for match in matches] for matches in actual] == [[1], []]


def test_short_items_match_only_whole_lines_or_documents():
    items = pa.table(
        {"item_id": [1, 2, 3], "text": ["Who wrote Hamlet?", "who wrote hamlet", "?"]}
    )
    end_word_by_text = {
        "WHO wrote Hamlet": 3,
        None: None,
        "A quiz\r\n\r\nWho wrote Hamlet?\nWho wrote Hamlet?": 5,
        "?": None,
        "Who wrote\nHamlet?": 3,
        "Nobody asks who wrote Hamlet.": None,
        "Who wrote Faust?": None,
    }
    actual = (
        BenchmarkIndex(items, MatchTolerance())
        .search(pa.array(list(end_word_by_text)))
        .to_pylist()
    )
    assert actual == [
        [{"item_id": i, "edits": 0, "end_word": end} for i in (1, 2) if end]
        for end in end_word_by_text.values()
    ]


@pytest.mark.parametrize("index_bytes", [10**6, 500])
def test_edge_case_documents_and_benchmark_items(spark, index_bytes):
    question = "Wie heißt die Hauptstadt von Österreich, und warum?"
    essay = generate_text(7, 300)
    items = [
        (1, question),
        (1, question),
        (2, essay),
        (3, "one"),
        (4, None),
        (5, ""),
        (None, "a text without an id"),
    ]
    leaks = [
        (
            1,
            f"{generate_text(8, 50_000)} WIE heißt\ndie Hauptstadt - von ÖSTERREICH (und warum",
        ),
        (2, " ".join(essay.split()[100:250])),
    ]
    question_fragments = [
        (3, "Wie heißt die Hauptstadt"),
        (4, "von Österreich, und warum?"),
    ]
    docs = documents(spark, leaks + question_fragments + make_edge_case_documents())
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    result = collect_dicts(find_leaks(docs, benchmark, index_bytes=index_bytes))
    assert len(result) == docs.count()
    expected = [
        (1, True, [(1, 0, 50_008)]),
        (2, True, [(2, 0, 80)]),
        *[(1003, True, [(3, 0, 1)])] * 2,
    ]
    assert_same_rows([row for row in result if row["matches"]], expected)
    decontaminated_df = drop_contaminated(docs, benchmark, index_bytes=index_bytes)
    assert_same_rows(
        decontaminated_df, docs.filter("doc_id NOT IN (1, 2, 1003) OR doc_id IS NULL")
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, generate_text(1, 9))]),
        ([(1, "a")], []),
        ([(1, None)], [(1, generate_text(1, 9))]),
    ],
)
def test_empty_tables(spark, rows, items):
    assert_same_rows(
        find_leaks(documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)),
        [(1, False, [])] * len(rows),
    )


def test_query_finds_all_exact_matches_and_reports_correct_edit_distances(
    spark, sample_dir
):
    items, docs = (
        {
            row[key]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in read_table_rows(sample_dir, name)
        }
        for name, key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    result = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    assert result.keys() == docs.keys() and any(
        row["contaminated"] for row in result.values()
    )
    for doc_id, text in docs.items():
        edits = {
            match["item_id"]: match["edits"] for match in result[doc_id]["matches"]
        }
        assert {i for i, item in items.items() if item in text} == {
            i for i in edits if edits[i] == 0
        }
        assert all(
            min_substring_edit_distance(items[i].split(), text.split()) == edits[i]
            for i in edits
        )
