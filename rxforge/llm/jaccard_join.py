"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Signature trees find and verify matching pairs (links). The rest of this module generates candidates
by deciding which texts must be assigned to the same tree:

1. Exact duplicates are removed.
2. Prefix filter: with shingles sorted by ascending document frequency, two similar texts must share
   a shingle in their prefixes. Most prefixes contain only unique shingles, so those texts need no
   tree.
3. Positional filter: the later the first shared shingle appears, the shorter a matching text must
   be. This prunes pages that share a template but have too much unique content.
4. Each remaining text is assigned to the trees of its two most frequent prefix shingles, along with
   the shortest text containing that shingle. This merges almost all of a cluster of near duplicates
   or templated pages in time linear in its size.
5. If a prefix shingle still spans multiple components, every text outside its largest component is
   compared with all other texts that share the shingle. This makes the result exact.
6. When counting links, each pair of texts in a component is compared in exactly one more tree,
   unless the positional filter restricts both texts to shorter matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    assign_buckets,
    bounds_to_row_indices,
    run_starts,
    window_hashes,
)
from rxforge.llm.components import connected_components
from rxforge.llm.frames import (
    Stored,
    document_key,
    salted_join,
    add_salt,
    collect_salts,
    get_shuffle_partitions,
)
from rxforge.llm.parcels import BLOCK_BYTES, Inbox, Message, Post, get_block_group
from rxforge.llm.signature_tree import SignatureJoin, count_similar_sets
from rxforge.llm.words import split_words, text_slices


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity of at least `percent`.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive
    words, or the whole text if it is shorter. `tree_texts` is about half the number of texts per
    tree; it bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tree_texts: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Need shingle_words >= 1 and 0 < percent <= 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for text_slice in text_slices(texts):
            words = split_words(pc.ascii_lower(texts[text_slice]))
            pad_offsets = self.shingle_words * np.arange(len(words.bounds))
            padded = np.zeros(words.bounds[-1] + pad_offsets[-1], np.uint64)
            padded[
                np.arange(words.bounds[-1])
                + pad_offsets[bounds_to_row_indices(words.bounds)]
            ] = words.hashes()
            shingles = window_hashes(padded, range(self.shingle_words))
            for start, n_words in zip(
                words.bounds + pad_offsets, np.diff(words.bounds).tolist()
            ):
                n_shingles = max(n_words - self.shingle_words + 1, min(n_words, 1))
                sorted_hashes = np.sort(shingles[start : start + n_shingles])
                yield sorted_hashes[run_starts(sorted_hashes)]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    Groups are the connected components of the similarity graph, identified by their smallest ID.
    Texts that are null or contain no words have no shingles and never match. Duplicate rows match
    like any other identical texts. `component_id` is null only if all IDs in the component are.

    `count_links` adds `n_links`, the exact number of other rows that each row matches. Its cost is
    quadratic in the number of distinct texts in a component.
    """
    docs = docs.select("doc_id", "text")
    component_labels = Stored.outcome_of(
        _label_components, docs, similarity, count_links
    ).rows
    doc_digests = add_salt(docs.select("doc_id", _text_digest()), "doc_id")
    has_shingles = F.col("n_shingles") > 0
    n_links = F.when(has_shingles, F.col("n_links")).otherwise(0).alias("n_links")
    return salted_join(doc_digests, component_labels, ["digest"]).select(
        "doc_id",
        "n_shingles",
        F.when(has_shingles, F.col("lowest_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_shingles, F.col("rows")).otherwise(1).alias("component_size"),
        *([n_links] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, per `find_near_duplicate_groups` component."""
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    texts = _deduplicate_texts(docs.where(has_words))
    components = _classes(texts, similarity).join(texts.select("node", "key"), "node")
    representatives = components.groupBy("component").agg(
        F.min_by("node", "key").alias("node")
    )
    deduplicated = texts.join(
        Stored(representatives.select("node")).for_join(), "node", "semi"
    )
    return deduplicated.select("doc.*").unionAll(docs.where(~has_words))


def _label_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Map each text `digest` to its `n_shingles` and its component's `lowest_id` and `rows`."""
    texts = _deduplicate_texts(docs)
    components = _classes(texts, similarity)
    if count_links:
        components = _add_link_counts(Stored(components).rows, texts, similarity)
    components = add_salt(components.join(texts, "node"), "node")
    component_stats = components.groupBy("component").agg(
        F.min("key.doc_id").alias("lowest_id"),
        F.sum("copies").alias("rows"),
        collect_salts(),
    )
    labelled = salted_join(components, component_stats, ["component"])
    n_links = (
        [(F.col("links") + F.col("copies") - 1).alias("n_links")] if count_links else []
    )
    return labelled.select(
        "digest", "salts", "n_shingles", "lowest_id", "rows", *n_links
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct `text` with a `node` ID, its first row as `doc` and that row's `key`."""
    row_struct = F.struct("*")
    keyed_docs = docs.select(
        row_struct.alias("doc"), document_key().alias("key"), _text_digest()
    )
    sort_key = F.struct("key", F.to_json(F.col("doc").dropFields("text")))
    texts = (
        add_salt(keyed_docs, "key.doc_id")
        .groupBy("digest")
        .agg(
            F.min_by("doc", sort_key).alias("doc"),
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            collect_salts(),
        )
    )
    nodes = Stored(texts.withColumn("node", F.monotonically_increasing_id())).rows
    return nodes.withColumn("text", F.col("doc.text"))


def _classes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each `node` to a connected `component`, identified by its smallest node ID.

    The result also includes `n_shingles` and `largest_partner`.
    """
    texts = texts.select("node", "text")
    profiles = Stored(_build_prefix_profiles(texts, similarity)).rows
    candidates = Stored(_find_candidates(profiles, similarity.percent)).rows

    def add_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
        joined = nodes.join(components, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    initial_trees = _assign_initial_trees(candidates, similarity.tree_texts)
    components = connected_components(_merges(initial_trees, texts, similarity))
    remaining_trees = _assign_remaining_trees(
        add_component(candidates, components), similarity.tree_texts
    )
    components = connected_components(
        components.union(_merges(remaining_trees, texts, similarity))
    )
    sizes = profiles.select(
        "node", "n_shingles", _max_match_size(0, similarity.percent)
    )
    return add_component(sizes, components)


def _build_prefix_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each node's `n_shingles` and `prefix` (its rarest shingles, minus any unique to it).

    Frequencies are counted per token, a truncated shingle hash. Token collisions can only add
    candidates, so no matches are lost.
    """
    router = Post.for_texts(texts)

    def request_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        for batch in batches:
            for text_slice in text_slices(batch["text"], BLOCK_BYTES):
                yield from _emit_frequency_requests(
                    batch[text_slice], similarity, router.groups
                )

    responses = router.exchange(
        _emit_frequency_responses, router.send(texts, request_frequencies)
    )
    schema = "node long, n_shingles long, prefix array<long>"
    return router.receive(
        lambda inbox: _build_prefixes(inbox, similarity.percent), schema, responses
    )


def _emit_frequency_requests(
    block: pa.RecordBatch, similarity: SimilarityConfig, groups: int
) -> Iterator[Message]:
    shingle_sets = list(similarity.shingle_sets(block["text"]))
    nodes = block["node"].to_numpy()
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    tokens = assign_buckets(shingles, groups) << 32 | shingles.astype(np.uint32)
    order = np.argsort(tokens)
    starts = run_starts(tokens[order])
    tokens = tokens[order[starts]]
    counts = np.diff(starts, append=len(order)).astype(np.uint32)

    source_group = get_block_group(nodes[0])
    request = {"token": tokens.astype(np.uint32), "count": counts}
    yield Message(
        "tokens", tokens >> 32, request | {"sender": np.full(len(tokens), source_group)}
    )
    yield Message("texts", source_group, {"node": nodes, "size": sizes})
    yield Message("counts", source_group, {"count": counts})
    yield Message(
        "postings",
        source_group,
        {
            "text": bounds_to_row_indices(sizes_to_bounds(sizes)).astype(np.uint32)[
                order
            ]
        },
    )


def _emit_frequency_responses(inbox: Inbox) -> Iterator[Message]:
    yield from inbox.keep(inbox.kinds - {"tokens"})
    if "tokens" in inbox.kinds:
        requests = inbox["tokens"]
        token_idx, _ = pd.factorize(requests["token"])
        totals = (
            np.bincount(token_idx, requests["count"])
            .clip(max=2**32 - 1)
            .astype(np.uint32)[token_idx]
        )
        yield inbox.reply(
            "frequencies",
            requests,
            total=totals,
            token=requests["token"] * (totals > 1),
        )


def _build_prefixes(inbox: Inbox, percent: int) -> pa.Table:
    texts = inbox["texts"]
    sizes = texts["size"]
    prefix_tokens = np.zeros(0, np.int64)
    lengths = np.zeros_like(texts["size"])
    if "frequencies" in inbox.kinds:
        # Requests and responses are both ordered by group, so they align by position.
        responses = inbox["frequencies"]
        text_idx = inbox["postings"]["text"]
        token_idx = bounds_to_row_indices(sizes_to_bounds(inbox["counts"]["count"]))
        is_shared = (responses["total"] > 1)[token_idx]
        n_unshared = np.bincount(text_idx[~is_shared], minlength=len(sizes))
        max_mismatches = sizes * (100 - percent) // 100
        lengths = np.maximum(np.minimum(max_mismatches + 1, sizes) - n_unshared, 0)

        is_candidate = is_shared & (lengths > 0)[text_idx]
        text_idx = text_idx[is_candidate]
        token_idx = token_idx[is_candidate]
        tokens = responses["sender"][token_idx] << 32 | responses["token"][token_idx]
        order = np.lexsort([tokens, responses["total"][token_idx], text_idx])
        text_idx = text_idx[order]
        prefix_tokens = tokens[order][
            np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
            < lengths[text_idx]
        ]
    prefixes = to_list_array(prefix_tokens, sizes_to_bounds(lengths))
    return pa.table({"node": texts["node"], "n_shingles": sizes, "prefix": prefixes})


def _max_match_size(place: int | Column, percent: int) -> Column:
    """Return the maximum shingle count of a match whose overlap starts at prefix index `place`."""
    size = F.col("n_shingles")
    # At the last prefix position, exactly the minimum overlap required for a match remains.
    max_overlap = F.ceil(size * percent / 100) + F.size("prefix") - 1 - place
    return (F.floor(max_overlap * (100 + percent) / percent) - size).alias(
        "largest_partner"
    )


def _find_candidates(profiles: DataFrame, percent: int) -> DataFrame:
    """Return each candidate `node` with the `prefix` tokens that pass the positional filter.

    An overlap can only include shingles from the first shared one onwards, which bounds the size of
    a match. `busiest` holds the two most frequent tokens, each with its text count (`texts`) and
    the node ID of its shortest text (`shortest`).
    """
    size = F.col("n_shingles")
    postings = profiles.select(
        "*", F.posexplode("prefix").alias("place", "token")
    ).select("node", "n_shingles", "token", _max_match_size(F.col("place"), percent))
    postings = add_salt(postings, "node")
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("texts"),
        F.min(F.struct("n_shingles", "node")).alias("shortest"),
        F.max("largest_partner").alias("largest_wanted"),
        collect_salts(),
    )
    token_struct = F.struct("texts", "token", F.col("shortest.node").alias("shortest"))
    return (
        salted_join(postings, token_stats.where(F.col("texts") > 1), ["token"])
        .where(F.col("shortest.n_shingles") <= F.col("largest_partner"))
        .where(size <= F.col("largest_wanted"))
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(token_struct), asc=False).alias("tokens"))
        .withColumns(
            {"prefix": F.col("tokens.token"), "busiest": F.slice("tokens", 1, 2)}
        )
        .drop("tokens")
    )


def _chunk_count(texts: str | Column, tree_texts: int) -> Column:
    return F.ceil(F.try_divide(texts, F.lit(tree_texts)))


def _assign_initial_trees(candidates: DataFrame, tree_texts: int) -> DataFrame:
    """Assign each text to one tree for each of its two most frequent tokens.

    A frequent token is split across many trees, and the second token buckets the same texts
    differently, so the trees overlap. Trees with the same token and salt share a partition key,
    `grove`. The token's shortest text belongs in all of them, so it is emitted once per `grove`
    with a null `tree`.
    """
    chunk_id = F.pmod(F.xxhash64("token", "node"), _chunk_count("texts", tree_texts))
    assignments = candidates.select("node", F.inline("busiest"))
    assignments = add_salt(
        assignments.withColumn("tree", F.xxhash64("token", chunk_id)), "tree"
    )
    assignments = assignments.withColumn("grove", F.xxhash64("token", "salt"))
    shortest_nodes = assignments.where(F.col("texts") > tree_texts).selectExpr(
        "grove", "shortest AS node"
    )
    return (
        assignments.select("grove", "tree", "node")
        .unionByName(shortest_nodes.distinct(), allowMissingColumns=True)
        .withColumn("component", F.col("node"))
    )


def _assign_remaining_trees(profiles: DataFrame, tree_texts: int) -> DataFrame:
    """Assign trees so that any two texts with a common prefix token share a component or a tree.

    Tokens with the same largest component are processed together. Their texts are split into
    chunks, starting with those outside that component. Each tree holds two chunks, at least one of
    which is outside it.
    """
    postings = profiles.select("node", "component", F.explode("prefix").alias("token"))
    postings = add_salt(postings, "node")
    component_counts = postings.groupBy("token", "component").agg(
        F.count("*").alias("texts"), collect_salts()
    )
    cross_component_tokens = (
        component_counts.withColumn("salt", F.explode("salts"))
        .groupBy("token")
        .agg(
            F.max_by("component", F.struct("texts", "component")).alias("largest"),
            (F.min("component") < F.max("component")).alias("is_disputed"),
            collect_salts(),
        )
        .where("is_disputed")
    )
    members = salted_join(postings, cross_component_tokens, ["token"]).where(
        "is_disputed"
    )
    members = Stored(members.select("largest", "node", "component").distinct()).rows
    assignments = _build_chunk_pairs(
        members, "largest", F.col("component") != F.col("largest"), tree_texts
    )
    tree_id = F.xxhash64("largest", "low", "high")
    return assignments.where(F.col("low") != F.col("high")).select(
        tree_id.alias("grove"), tree_id.alias("tree"), "node", "component"
    )


def _build_chunk_pairs(
    members: DataFrame, by: str, is_probe: Column, tree_texts: int
) -> DataFrame:
    """Split each multi-node group into chunks, and pair its `is_probe` chunks with all its chunks.

    Returns one row per node and chunk pair (`low`, `high`) that includes its chunk (`piece`).
    """
    members = add_salt(members, "node")
    chunk_counts = members.groupBy(by).agg(
        _chunk_count(F.count_if(is_probe), tree_texts).alias("outside"),
        _chunk_count(F.count_if(~is_probe), tree_texts).alias("inside"),
        (F.count("*") > 1).alias("has_several"),
        collect_salts(),
    )
    node_hash = F.xxhash64(by, "node")
    n_probe = F.col("outside")
    n_other = F.col("inside")
    chunk_id = F.when(is_probe, F.pmod(node_hash, n_probe)).otherwise(
        n_probe + F.pmod(node_hash, n_other)
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(is_probe, n_probe + n_other).otherwise(n_probe) - 1
    )
    return (
        salted_join(members, chunk_counts.where("has_several"), [by])
        .where("has_several")
        .select("*", chunk_id.alias("piece"), F.explode(paired_chunks).alias("partner"))
        .withColumns(
            {"low": F.least("piece", "partner"), "high": F.greatest("piece", "partner")}
        )
    )


def _assign_counting_trees(components: DataFrame, tree_texts: int) -> DataFrame:
    """Assign texts to trees so that each candidate pair is counted in exactly one `tree`."""
    # The shorter text in a matching pair must allow a match of at least its own size.
    may_be_shorter = F.col("largest_partner") >= F.col("n_shingles")
    assignments = _build_chunk_pairs(
        components, "component", may_be_shorter, tree_texts
    )
    return assignments.select(
        F.concat_ws(" ", "component", "low", "high").alias("tree"), "piece", "node"
    )


def _add_link_counts(
    components: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `links`, the number of matching rows from other nodes, without materialising pairs."""

    def count_links_per_tree(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(
                    batch[name].to_pylist()
                    for name in ("tree", "node", "copies", "piece")
                ),
                similarity.shingle_sets(batch["text"]),
            )
        )
        for _, members in groupby(rows, itemgetter(0)):
            _, nodes, copy_counts, chunk_ids, shingle_sets = zip(*members)
            link_counts = count_similar_sets(
                shingle_sets, copy_counts, chunk_ids, similarity.percent
            )
            yield pa.record_batch([list(nodes), link_counts], ["node", "links"])

    assignments = Stored(
        _assign_counting_trees(components, similarity.tree_texts)
    ).for_join()
    counts = (
        texts.select("node", "text", "copies")
        .join(assignments, "node")
        .repartition(get_shuffle_partitions(texts), "tree")
        .sortWithinPartitions("tree")
        .mapInArrow(count_links_per_tree, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    return components.join(Stored(counts).rows, "node", "left").fillna(0, "links")


def _merges(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run a similarity join within each `tree`, including the texts shared across its `grove`.

    `seats` holds the node-to-tree assignments. Returns one edge per merged component rather than
    one per matching pair.
    """

    def join_within_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["grove"].to_pylist(),
                batch["tree"].to_pylist(),
                similarity.shingle_sets(batch["text"]),
                batch["component"].to_pylist(),
            )
        )
        shared_rows = {}
        for (partition_key, tree_id), members in groupby(rows, itemgetter(0, 1)):
            if tree_id is None:
                shared_rows = {partition_key: list(members)}
                continue
            *_, shingle_sets, components = zip(
                *shared_rows.get(partition_key, ()), *members
            )
            if merges := SignatureJoin(
                shingle_sets, components, similarity.percent
            ).merges():
                yield pa.record_batch(
                    list(map(list, zip(*merges))), ["node", "component"]
                )

    return (
        texts.join(Stored(seats).for_join(), "node")
        .repartition(get_shuffle_partitions(texts), "grove")
        .sortWithinPartitions("grove", F.asc_nulls_first("tree"))
        .mapInArrow(join_within_trees, "node long, component long")
    )
