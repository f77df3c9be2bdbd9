import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from weftworks.llm import qgram_filter, queries
from weftworks.llm.decontamination import (
    ContaminationRules,
    contamination_report,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of the text, using the full DP table."""
    columns = np.arange(len(text) + 1)
    characters = np.array(list(text), "U1")
    costs = np.zeros(len(columns), int)
    for passage_char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (characters != passage_char)
        )
        costs = np.minimum.accumulate(next_costs - columns) + columns
    return costs.min()


def add_typos(text, num_edits, rng):
    """Add synthetic typos by randomly inserting, deleting or substituting characters."""
    ops = rng.choice(["i", "d", "s", "ids"])
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        op = rng.choice(ops)
        text = (
            text[:pos]
            + ("" if op == "d" else rng.choice("xšū"))
            + text[pos + (op != "i") :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 18])
def test_qgram_filter_finds_all_matches_with_exact_edit_distances(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(4)
    rules = ContaminationRules()
    passages = [
        *(generate_text(n, 40, 30)[:size] for n, size in enumerate((24, 40, 77, 100))),
        "ab" * 30,
    ]
    max_edits = [rules.budget(passage) for passage in passages]
    longest = passages[3]
    texts = ["", longest[:50], longest[50:], longest[10:], longest[:-10], "ab" * 400]
    for n in range(250):
        noisy_passage = add_typos(
            passages[n % 5], rng.randrange(max_edits[n % 5] + 4), rng
        )
        texts.append(
            generate_text(n + 9, n % 3, 30)
            + noisy_passage
            + generate_text(n + 8, n % 4, 30)
        )

    matches = {}
    for text_idx, passage_idx, edits in zip(
        *qgram_filter.PassageIndex(passages, max_edits).find(texts)
    ):
        matches[text_idx, passage_idx] = min(
            edits, matches.get((text_idx, passage_idx), edits)
        )
    assert matches == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text)) <= max_edits[p]
    }


@pytest.mark.parametrize(
    "rules", [ContaminationRules(), ContaminationRules(index_passages=9)]
)
def test_reports_and_drops_full_partial_and_reformatted_matches(spark, rules):
    first = generate_text(71, 40)
    second = generate_text(72, 9)
    third = generate_text(73, 12)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, second),
        (None, third),
        (4, None),
        (5, "one"),
    ]
    contaminated_rows = [
        (51, first.upper().replace(" ", "\n "), [1], 0),
        (None, f"{generate_text(80, 50_000)} {first[101:251]}", [1], 0),
        (61, f"{second[:20]}#{second[21:]}", [2, 3], 1),
        (61, f"{second[:20]}#{second[21:]}", [2, 3], 1),
        (62, third, [], 0),
    ]
    clean_rows = [*make_edge_case_rows(), (63, first[:80])]
    documents = with_conflicting_columns(
        create_documents_df(spark, clean_rows + [row[:2] for row in contaminated_rows])
    )
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    expected = [(row[0], False, [], None) for row in clean_rows]
    expected += [
        (doc_id, True, item_ids, edits)
        for doc_id, _, item_ids, edits in contaminated_rows
    ]
    assert_same_rows(contamination_report(documents, benchmark, rules), expected)
    decontaminated = drop_contaminated(documents, benchmark, rules)
    assert_same_rows(
        decontaminated, [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows]
    )


def test_empty_tables(spark):
    documents = create_documents_df(spark, [(1, generate_text(1, 30))])
    benchmark = documents.toDF("item_id", "text")
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 1
    assert contamination_report(documents.limit(0), benchmark).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = collect_sorted_rows(
        spark.read.parquet(f"{medium_dir}/benchmark.parquet"), "text"
    )
    documents = collect_sorted_rows(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text for (item,) in items)) for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_leaks(spark, medium_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)


def test_filter_searches_every_shard_of_large_benchmark(spark):
    items = [(n, generate_text(500 + n, 12)) for n in range(8)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [
        *((n, f"{generate_text(n, 20)} {item}") for n, item in items),
        (8, generate_text(8, 40)),
        (9, None),
    ]
    decontaminated = drop_contaminated(
        create_documents_df(spark, rows),
        benchmark,
        ContaminationRules(index_passages=6),
    )
    assert sorted(row.doc_id for row in decontaminated.collect()) == [8, 9]
