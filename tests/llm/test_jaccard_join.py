"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxforge.llm import jaccard_join
from rxforge.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rxforge.llm.signature_tree import Node, SignatureJoin, count_similar_sets
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_corpus,
    numbered,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows


def get_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def find_connected_components(sets, percent):
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def find_similar_documents(sets, percent):
    neighbors = [[] for _ in sets]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            neighbors[i].append(j)
            neighbors[j].append(i)
    return neighbors


def generate_near_duplicates(seed):
    """Generate clusters of texts with a shared passage by making small edits to earlier texts."""
    rng = random.Random(seed)
    passage = words(12, "passage")
    texts = [passage + words(rng.randint(0, 60), cluster) for cluster in range(8)]
    for index in range(150):
        text = list(rng.choice(texts))
        position = rng.randrange(len(text))
        text[position : position + rng.randint(0, 2)] = words(
            rng.randint(0, 2), (index % 20,)
        )
        texts.append(text)
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
        "",
        None,
        None,
    ]


@given(
    sets=st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    percent=st.integers(1, 100),
)
@settings(database=None, deadline=None)
def test_signature_tree_matches_brute_force_despite_bit_collisions(sets, percent):
    colliding_hashes = [
        np.array(sorted(token * 96 for token in tokens), np.uint64) for tokens in sets
    ]
    merges = dict(SignatureJoin(colliding_hashes, range(len(sets)), percent).merges())
    assert [
        merges.get(index, index) for index in range(len(sets))
    ] == find_connected_components(sets, percent)


@pytest.mark.parametrize("are_copies", [True, False])
def test_signature_tree_prunes_most_comparisons(monkeypatch, are_copies):
    def spy_max_overlap(node, other, original=Node.max_overlap):
        visited.append(node)
        return original(node, other)

    visited = []
    sets = np.random.default_rng(0).integers(0, 2**63, (256, 100)).astype(np.uint64)
    if are_copies:
        sets[:, 1:] = sets[0, 1:]
    monkeypatch.setattr(Node, "max_overlap", spy_max_overlap)
    assert (
        len(SignatureJoin(np.sort(sets), range(256), 85).merges()) == 255 * are_copies
    )
    assert len(visited) < 256 * 255 / 2 / 10


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85, tree_texts=4), SimilarityConfig(2, 60)]
)
def test_groups_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.percent)
    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    labels = find_connected_components(sets, similarity.percent)
    expected = [
        (n, len(sets[n]), label, labels.count(label)) for n, label in enumerate(labels)
    ]
    assert (
        sorted(find_near_duplicate_groups(numbered(spark, texts), similarity).collect())
        == expected
    )


def test_templated_pages_are_grouped_exactly_with_few_candidates(spark, monkeypatch):
    def spy_merges(candidates_df, *args, original=jaccard_join._merges):
        candidate_counts.append(candidates_df.count())
        return original(candidates_df, *args)

    # A page with at most 18 unique words matches the first page and no other.
    template = words(100, "template")
    candidate_counts = []
    lengths = [6, *(13 + index % 11 for index in range(330))]
    texts = [" ".join(template + words(length, n)) for n, length in enumerate(lengths)]
    labels = find_connected_components([get_shingles(text, 5) for text in texts], 80)
    assert [label == 0 for label in labels] == [length <= 18 for length in lengths]

    monkeypatch.setattr(jaccard_join, "_merges", spy_merges)
    groups = find_near_duplicate_groups(
        numbered(spark, texts), SimilarityConfig(tree_texts=4)
    )
    assert [row.component_id for row in sorted(groups.collect())] == labels
    assert sum(candidate_counts) < 2 * len(texts)


@pytest.mark.parametrize("percent", [50, 70, 100])
def test_groups_match_brute_force_for_varied_set_sizes_and_small_vocabulary(
    spark, percent
):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample(words(14, cluster), rng.randint(1, 14)))
        for cluster in range(100)
        for _ in range(5)
    ]
    labels = find_connected_components(
        [get_shingles(text, 1) for text in texts], percent
    )
    groups = find_near_duplicate_groups(
        numbered(spark, texts), SimilarityConfig(1, percent, tree_texts=2)
    )
    assert [row.component_id for row in sorted(groups.collect())] == labels


@given(
    candidates=st.lists(
        st.tuples(
            st.sets(st.integers(0, 7), min_size=1), st.integers(1, 5), st.booleans()
        ),
        min_size=1,
        max_size=14,
    ),
    percent=st.integers(1, 100),
)
@settings(database=None, deadline=None)
def test_count_similar_sets_includes_duplicates_of_each_neighbor(candidates, percent):
    sets, copy_counts, random_sides = zip(*candidates)
    hashes = [np.array(sorted(tokens), np.uint64) for tokens in sets]
    for sides in (random_sides, [0] * len(sets)):
        expected = [
            sum(
                copy_counts[j]
                for j in neighbors
                if sides[i] != sides[j] or len(set(sides)) == 1
            )
            for i, neighbors in enumerate(find_similar_documents(sets, percent))
        ]
        assert count_similar_sets(hashes, copy_counts, sides, percent) == expected


def test_link_counts_match_brute_force_and_distinguish_chain_from_clique(spark):
    chain = [" ".join(words(120, "chain")[start : start + 100]) for start in (0, 6, 12)]
    clique = [" ".join([*words(100, "clique"), suffix]) for suffix in "abc"]
    star = [
        " ".join(words(100, "star") + words(12 * bool(n), ("ray", n)))
        for n in range(11)
    ]
    texts = [*chain, *clique, *star, star[1], *generate_near_duplicates(85)]
    groups = find_near_duplicate_groups(
        numbered(spark, texts), SimilarityConfig(4, 85, 4), count_links=True
    )
    link_counts = [row.n_links for row in sorted(groups.collect())]
    assert link_counts[:9] == [1, 2, 1, 2, 2, 2, 11, 2, 1]
    assert link_counts == list(
        map(len, find_similar_documents([get_shingles(text, 4) for text in texts], 85))
    )


def test_similarity_threshold_is_inclusive(spark, pooled_parcels):
    text = words(24, "text")
    docs = numbered(spark, [" ".join(text), " ".join(text[:20]), " ".join(text[5:])])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [0, 2]


def test_handles_edge_case_rows(spark):
    duplicates = [(8, LONG_TEXT + " more"), (None, "SAID twice"), (9, "nobody's text")]
    docs = with_colliding_columns(make_corpus(spark, [*duplicates, *EDGE_CASE_ROWS]))
    groups = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id", "component_size")
        .collect()
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (1, 2, 3, 5, 5, 7, None)]
    grouped = [
        (4, 4, 3),
        (4, 4, 3),
        (None, 4, 3),
        (6, 6, 2),
        (8, 6, 2),
        (9, 9, 2),
        (None, 9, 2),
    ]
    assert_same_rows(groups, singletons + grouped)

    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 2, 3, 4, 5, 5, 6, 7, 9, None]
    )
    assert_colliding_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(numbered(spark, [])).collect() == []
