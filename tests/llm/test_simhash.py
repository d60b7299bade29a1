import random

import pytest
import xxhash

from docferry.llm import queries
from docferry.llm.components import EDGE_SCHEMA, connected_components
from docferry.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    lower_ascii,
    enumerate_texts,
    generate_text,
    read_rows,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def pairs_within_hamming_distance(fingerprints, distance=3):
    return [
        (left, right)
        for left, left_hash in fingerprints.items()
        for right, right_hash in fingerprints.items()
        if left < right and ((left_hash ^ right_hash) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "A b C d", generate_text(1, 500)],
    ids=lambda t: repr(t)[:20],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint((text or "").encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, max_bucket", [(3, 512), (3, 40), (1, 512), (5, 512)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(500)]
    values = {
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    } | {*centres}
    values |= {
        flip_random_bits(centres[0], rng.randrange(8), range(40, 64))
        for _ in range(500)
    }
    fingerprints = {value - 2**63: value for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = (
        link_fingerprints(fingerprints_df, distance, max_bucket).distinct().collect()
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )
    assert all(edge.parent < edge.node for edge in edges)


def test_connected_components_on_long_path_and_star_graphs(spark, as_on_a_cluster):
    nodes = random.Random(1).sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], node) for node in nodes[151:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = {
        n: root
        for n, root in reference_connected_components(nodes, edges).items()
        if n != root
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        *enumerate_texts(EDGE_CASE_TEXTS),
        (None, "ONE"),
        (None, "no id"),
        (None, "no id"),
        (21, long_text),
    ]
    rows += [
        (20, f"{long_text} more"),
        (20, f"{long_text} more"),
        (20, "same id"),
        (22, "Same ID"),
    ]
    docs_df = with_clashing_columns(
        make_text_df(spark, rows), "fingerprint", "document", "row"
    )
    groups = group_near_duplicates(docs_df).select("doc_id", "component_id").collect()
    duplicates = {tuple(row) for row in groups if row.doc_id != row.component_id}
    assert duplicates == {(1, 0), (2, 0), (None, 3), (21, 20), (22, 20)} and len(
        groups
    ) == len(rows)

    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {row for row in rows if row[0] not in (1, 2, 21, 22)} - {(None, "ONE")}
    assert sorted(repr(row[:2]) for row in deduplicated_df.collect()) == sorted(
        map(repr, expected)
    )
    assert deduplicated_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_text_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, datasets):
    docs = read_rows(datasets["sf0.01"], "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    component_ids = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints)
    )
    actual = queries.near_duplicate_groups(spark, datasets["sf0.01"]).collect()
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
