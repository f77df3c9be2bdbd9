import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    count_text_shuffles,
    with_conflicting_columns,
)
from weftworks.llm import queries
from weftworks.llm.hamming_trie import find_hamming_edges
from weftworks.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = find_connected_components(distinct, find_close_pairs(distinct, 2))
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            n
            for n, other in fingerprints
            if other in components[fingerprint] and n is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    "budget, task_rows", [(2, 10_000), (2, 60), (3, 10_000), (0, 10_000)]
)
def test_trie_connected_components_match_brute_force(spark, budget, task_rows):
    rng, fingerprints = random.Random(5), {0, 1 << 63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        for _ in range(250):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
            )
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(df, budget, task_rows).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, budget)
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    near_duplicates = [
        (100 + n, f"{generate_text(9, 400)} {generate_text(100 + n, n % 12)}")
        for n in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        *((200 + n, generate_text(8, 30).upper()) for n in range(40)),
    ]
    result = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert len({row.fingerprint for row in result if row.component_id == 100}) > 5
    assert_same_rows([(a, b % 2**64, c) for a, b, c in result], brute_force(rows))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (3, a),
        (2, a.upper()),
        (None, a),
        (5, b),
        (5, b),
        (5, c),
        (None, d),
        (None, d),
    ]
    documents = create_documents_df(spark, [*rows, (7, None), (8, " ")])
    deduplicated = drop_near_duplicates(with_conflicting_columns(documents))
    expected = [(2, a.upper()), (5, b), (5, c), (None, d), (7, None)]
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        deduplicated, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_deduplication_shuffles_text_column_once(spark, small_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert count_text_shuffles(drop_near_duplicates(documents)) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(a, f"{b:016x}", c) for a, b, c in brute_force(rows)]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)
