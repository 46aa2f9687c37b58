"""Tests for SimHash fingerprints, covering masks and clustering against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import simhash
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.support import EDGE_CASE_TEXTS, apply_to_texts, make_documents_df, prose
from tests.support import assert_rows, make_df, collect_tuples


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a tie of two",
        "a a a a a b",
        prose(0, 70_000),
    ]
    assert apply_to_texts(spark, simhash.fingerprint, texts) == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_distance(distance):
    masks = simhash.covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    for matched_mask in (0, masks[0]):
        refined_masks = simhash.covering_masks(distance, matched_mask)
        free_bits = [1 << bit for bit in range(64) if not matched_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in refined_masks)
            for bits in combinations(free_bits, distance)
        )


@pytest.mark.parametrize("bucket_rows", [24, simhash.BUCKET_ROWS])
def test_components_match_all_pairs_comparison(spark, bucket_rows):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**63, 2**64 - 1]
    for _ in range(250):
        parent = rng.choice([fingerprints[0], rng.choice(fingerprints)])
        fingerprints.append(
            parent ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
        )
    fingerprints_by_id = dict(
        zip(rng.sample(range(-500, 500), len(fingerprints)), fingerprints)
    )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints_by_id, 2)
        if (fingerprints_by_id[a] ^ fingerprints_by_id[b]).bit_count() <= 3
    ]
    df = make_df(
        spark,
        zip(fingerprints_by_id, map(signed, fingerprints)),
        "doc_id long, fingerprint long",
    )
    result_df = simhash.cluster_fingerprints(df, bucket_rows=bucket_rows)
    assert_rows(
        result_df.drop("fingerprint"),
        find_connected_components(fingerprints_by_id, edges).items(),
    )


def test_connects_chain_and_star_graphs_across_partitions(spark, as_if_large):
    nodes = random.Random(2).sample(range(1000), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[100], leaf) for leaf in nodes[101:]),
    ]
    result_df = connected_components(
        make_df(spark, edges * 2, EDGE_SCHEMA).repartition(8), links_per_task=40
    )
    roots = find_connected_components(nodes, edges)
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_groups_near_duplicates_and_keeps_one_row_per_group(spark, either_size):
    text, other_text = prose(1, 3000), prose(2, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " more"),
        (4, other_text),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (7, None), (8, " \n"), (None, other_text)]
    )
    assert_rows(
        simhash.find_near_duplicate_groups(docs_df).drop("fingerprint"),
        [(5, 3), (3, 3), (3, 3), (9, 3), (4, 4), (7, 7), (8, 7)],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "row"),
        [(3, "extra"), (4, "extra"), (7, "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(simhash.drop_near_duplicates(make_documents_df(spark, []))) == []
    )
