"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on a whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it, and each distinct bigram is a dish. Every table sends a customer to a shared
parent restaurant with a uniform base distribution. Gibbs sweeps sample the table counts at both
levels, and predictions are averaged over the sweeps after burn-in.

The vocabulary and the model are both fully distributed. The work is partitioned in three ways:

- a *block* holds a subset of the texts;
- a *bucket* holds a subset of the words, with their totals and parent table counts;
- a *shard* holds a subset of the bigrams. Bigrams are hash-partitioned by (context, word), so the
  restaurant of a frequent context is spread across all shards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforge.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    assign_buckets,
    row_sums,
    mix64,
)
from rxforge.llm.frames import Stored
from rxforge.llm.parcels import (
    BLOCK_BYTES,
    Inbox,
    Message,
    Post,
    PartialTotal,
    get_block_group,
    filter_by_kind,
    totals,
)
from rxforge.llm.restaurants import PitmanYorPrior
from rxforge.llm.words import split_words, text_slices

# Sentinel word hash that marks the end of a text. It is also the context of a text's first word.
_END_TOKEN = np.uint64(0)

_BLOCK_KINDS = ("texts", "tokens", "buckets")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the prior for each level and the burn-in and sample sweep counts."""

    contexts: PitmanYorPrior = PitmanYorPrior()
    parent: PitmanYorPrior = PitmanYorPrior()
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("Need burn_in >= 0 and samples >= 1")


def score_texts(
    docs: DataFrame,
    train_condition: Column,
    sampler: SamplerConfig = SamplerConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows matching `train_condition`, then score the full `text` of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under an add-one smoothed unigram model), `score` (log10 probability under the
    bigram model) and `perplexity`.

    A null text is treated as empty and has only the end token. All out-of-vocabulary words count
    as a single unknown word. Duplicate rows are kept in both training and output, and null IDs are
    preserved. With no training data, every token is the unknown word and both scores are 0.
    """
    post = Post.for_texts(docs, block_bytes)
    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").alias("text"),
        train_condition.eqNullSafe(True).alias("is_training"),
        F.monotonically_increasing_id().alias("number"),
    )
    encoded = Stored(
        post.send(input_df, partial(_encode_blocks, post.groups, block_bytes))
    )
    word_ids_df = post.exchange(
        partial(_assign_word_ids, post.groups), filter_by_kind(encoded.rows, "words")
    )
    corpus_df = Stored(
        word_ids_df.unionAll(filter_by_kind(encoded.rows, *_BLOCK_KINDS))
    ).rows
    encoded.discard()
    stats = totals(corpus_df)
    train_tokens = int(stats.get("train_tokens", 0))
    vocab_size = stats.get("known_words", 0) + 1

    blocks_df = filter_by_kind(corpus_df, "numbers", *_BLOCK_KINDS)
    bigrams_df = post.exchange(partial(_send_dishes_to_shards, post.groups), blocks_df)
    shards = Stored(post.exchange(_aggregate_dish_counts, bigrams_df))
    log_probs_df = _average_probabilities(
        post, shards.rows, _GibbsSweep(sampler, vocab_size)
    )
    shards.discard()

    score_block = partial(_score_block, post.groups, train_tokens + vocab_size)
    return post.receive(score_block, _SCORES_SCHEMA, blocks_df, log_probs_df).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _encode_blocks(
    groups: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Message]:
    """Tokenize texts in blocks and send each block's training word counts to the buckets."""
    for batch in batches:
        for block in (
            batch[row_slice] for row_slice in text_slices(batch["text"], block_bytes)
        ):
            hashes, lengths = [], []
            for row_slice in text_slices(block["text"]):
                words = split_words(pc.ascii_lower(block["text"][row_slice]))
                hashes.append(np.insert(words.hashes(), words.bounds[1:], _END_TOKEN))
                lengths.append(np.diff(words.bounds) + 1)
            tokens, vocabulary = pd.factorize(np.concatenate(hashes))
            texts = {
                "doc_id": block["doc_id"].fill_null(0).to_numpy(),
                "lacks_id": np.asarray(block["doc_id"].is_null()),
                "is_training": np.asarray(block["is_training"]),
                "length": np.concatenate(lengths),
            }
            counts = _sum_by_slot(
                tokens, np.repeat(texts["is_training"], texts["length"])
            )
            block_group = get_block_group(block["number"][0].as_py())
            buckets = assign_buckets(vocabulary, groups)
            senders = np.full(len(buckets), block_group)
            yield Message(
                "words",
                buckets,
                {"hash": vocabulary, "count": counts, "sender": senders},
            )
            yield Message("texts", block_group, texts)
            yield Message("tokens", block_group, {"word": tokens.astype(np.uint32)})
            yield Message("buckets", block_group, {"bucket": buckets})


def _assign_word_ids(groups: int, bucket: Inbox) -> Iterator[Message | PartialTotal]:
    """Count a bucket's words and assign IDs. Frequent words get low IDs to reduce shuffle size."""
    requests = bucket["words"]
    word_indices = np.unique(requests["hash"], return_inverse=True)[1]
    counts = _sum_by_slot(word_indices, requests["count"])
    word_ids = np.argsort(np.argsort(-counts, kind="stable")) * groups + bucket.group
    yield bucket.reply(
        "numbers", requests, number=word_ids[word_indices], count=counts[word_indices]
    )
    yield PartialTotal("train_tokens", counts.sum())
    yield PartialTotal("known_words", np.count_nonzero(counts))


class _Block:
    """A block's texts and distinct bigrams, with the bigram index of each token."""

    def __init__(self, inbox: Inbox):
        self.texts = inbox["texts"]
        tokens = inbox["tokens"]["word"]
        words = inbox.answers("numbers", inbox["buckets"]["bucket"])
        self.word_counts = words["count"][tokens]
        word_ids, ranks = np.unique(words["number"], return_inverse=True)
        contexts, next_words, self.dish_of_token = _factorize_pairs(
            np.roll(ranks[tokens], 1), ranks[tokens]
        )
        self.contexts = word_ids[contexts]
        self.words = word_ids[next_words]

    def shards(self, groups: int) -> np.ndarray:
        bigram_keys = self.contexts.view(np.uint64) * GOLDEN_RATIO_64 + self.words.view(
            np.uint64
        )
        return assign_buckets(mix64(bigram_keys), groups)


def _send_dishes_to_shards(groups: int, inbox: Inbox) -> Iterator[Message]:
    """Send each bigram in a block to its shard, even if it appears in no training text."""
    block = _Block(inbox)
    is_training = np.repeat(block.texts["is_training"], block.texts["length"])
    counts = _sum_by_slot(block.dish_of_token, is_training).astype(np.uint32)
    requests = {"context": block.contexts, "word": block.words, "customers": counts}
    yield Message("orders", block.shards(groups), requests)


def _aggregate_dish_counts(shard: Inbox) -> Iterator[Message]:
    """Sum bigram counts across blocks. Bigrams index into the shard-local vocabulary (`menu`)."""
    requests = shard["orders"]
    word_indices, vocabulary = pd.factorize(
        np.concatenate([requests["context"], requests["word"]]), sort=True
    )
    contexts, words, bigram_indices = _factorize_pairs(*np.split(word_indices, 2))
    bigrams = {
        "context": contexts,
        "word": words,
        "customers": _sum_by_slot(bigram_indices, requests["customers"]),
    }
    index_deltas = np.diff(bigram_indices, prepend=0).astype(np.int32)
    yield Message("menu", shard.group, {"number": vocabulary})
    yield Message("dishes", shard.group, bigrams)
    yield Message(
        "askers",
        shard.group,
        {"sender": requests["sender"], "step_to_dish": index_deltas},
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """A single Gibbs sweep, with the parent restaurant's totals from the previous sweep.

    Sweep 0 initializes the chain with heuristic table counts.
    """

    sampler: SamplerConfig
    choices: float
    number: int = 0
    parent_customers: float = 0
    parent_tables: float = 0
    parent_mass: float = 0

    @property
    def is_sample(self) -> bool:
        return self.number > self.sampler.burn_in

    @property
    def is_last(self) -> bool:
        return self.number == self.sampler.burn_in + self.sampler.samples

    def seat_contexts(self, groups: int, shard: Inbox) -> Iterator[Message]:
        """Sample table counts for a shard's bigrams and send per-word totals to the buckets."""
        yield from shard.keep(kind for kind in shard.kinds if kind.startswith("sample"))
        if "dishes" not in shard.kinds:
            return
        bigrams = shard["dishes"]
        vocabulary = shard["menu"]["number"]
        prior = self.sampler.contexts
        if self.number == 0:
            tables = np.ceil(bigrams["customers"] ** prior.discount).astype(np.int64)
        else:
            draws = shard.answers("draws", vocabulary % groups)
            parent_prior = self.sampler.parent
            base_mass = self._random(0).gamma(
                parent_prior.strength + parent_prior.discount * self.parent_tables
            )
            parent_probs = (draws["mass"] + base_mass / self.choices) / (
                self.parent_mass + base_mass
            )
            weight = (
                draws["openness"][bigrams["context"]] * parent_probs[bigrams["word"]]
            )
            tables = prior.draw_tables(
                bigrams["customers"], weight, self._random(1, shard.group)
            )

        report = {
            "rank": vocabulary // groups,
            "own_tables": _sum_by_slot(bigrams["context"], tables, len(vocabulary)),
            "parent_customers": _sum_by_slot(bigrams["word"], tables, len(vocabulary)),
        }
        if self.is_last:
            report["own_customers"] = _sum_by_slot(
                bigrams["context"], bigrams["customers"], len(vocabulary)
            )
        yield Message("reports", vocabulary % groups, report)
        if self.is_sample:
            yield Message(
                f"sample {self.number} of dishes", shard.group, {"tables": tables}
            )

    def seat_parent(self, bucket: Inbox) -> Iterator[Message | PartialTotal]:
        """Sample parent table counts for a bucket's words and send the shards their next inputs."""
        yield from bucket.keep(bucket.kinds - {"reports"})
        if "reports" not in bucket.kinds:
            return
        reports = bucket["reports"]
        parent_prior = self.sampler.parent
        ranks = reports["rank"]
        rng = self._random(2, bucket.group)
        word_stats = {
            name: _sum_by_slot(ranks, reports[name])
            for name in ("own_tables", "parent_customers")
        }
        customers = word_stats["parent_customers"]
        weight = (
            parent_prior.draw_openness(self.parent_tables, self._random(3))
            / self.choices
        )
        tables = parent_prior.draw_tables(
            customers, np.full(len(customers), weight), rng
        )
        word_stats["parent_tables"] = tables
        yield PartialTotal("parent_customers", customers.sum())
        yield PartialTotal("parent_tables", tables.sum())

        if self.is_last:
            context_counts = _sum_by_slot(ranks, reports["own_customers"])
            yield bucket.reply("sizes", reports, own_customers=context_counts[ranks])
            for sweep_index in range(self.sampler.burn_in + 1, self.number + 1):
                sample = (
                    word_stats
                    if sweep_index == self.number
                    else bucket[f"sample {sweep_index} of words"]
                )
                response = {name: sample[name][ranks] for name in word_stats}
                yield bucket.reply(f"totals {sweep_index}", reports, **response)
            return
        # Normalizing the gamma draws by their sum gives a sample of the parent distribution.
        mass = rng.gamma(customers - parent_prior.discount * tables).astype(np.float32)
        new_table_weights = self.sampler.contexts.draw_openness(
            word_stats["own_tables"], rng
        )
        draws = {
            "mass": mass[ranks],
            "openness": new_table_weights.astype(np.float32)[ranks],
        }
        yield bucket.reply("draws", reports, **draws)
        yield PartialTotal("parent_mass", mass.sum(dtype=float))
        if self.is_sample:
            yield Message(f"sample {self.number} of words", bucket.group, word_stats)

    def _random(self, *stream: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same values."""
        return np.random.default_rng([self.sampler.seed, self.number, *stream])


def _average_probabilities(
    post: Post, shards_df: DataFrame, sweep: _GibbsSweep
) -> DataFrame:
    """Run the chain starting at `sweep` and return each requested bigram's log10 probability."""
    state = None
    samples = []
    bigrams_df = filter_by_kind(shards_df, "dishes", "menu")
    while len(samples) < sweep.sampler.samples:
        inputs = [bigrams_df, state.rows] if state else [bigrams_df]
        reports_df = post.exchange(partial(sweep.seat_contexts, post.groups), *inputs)
        previous_state = state
        state = Stored(post.exchange(sweep.seat_parent, reports_df))
        if previous_state:
            previous_state.discard()
        next_sweep = _GibbsSweep(
            sweep.sampler, sweep.choices, sweep.number + 1, **totals(state.rows)
        )
        if sweep.is_sample:
            samples.append(next_sweep)
        sweep = next_sweep

    log_probs = Stored(
        post.exchange(
            partial(_predict_log_probabilities, post.groups, samples),
            shards_df,
            state.rows,
        )
    )
    state.discard()
    return log_probs.rows


def _predict_log_probabilities(
    groups: int, after_samples: Sequence[_GibbsSweep], shard: Inbox
) -> Iterator[Message]:
    if "dishes" not in shard.kinds:
        return
    bigrams = shard["dishes"]
    requests = shard["askers"]
    buckets = shard["menu"]["number"] % groups
    context_counts = shard.answers("sizes", buckets)["own_customers"][
        bigrams["context"]
    ]
    prob_sums = 0
    for next_sweep in after_samples:
        word_stats = shard.answers(f"totals {next_sweep.number - 1}", buckets)
        parent_probs = next_sweep.sampler.parent.predictive(
            word_stats["parent_customers"],
            word_stats["parent_tables"],
            next_sweep.parent_customers,
            next_sweep.parent_tables,
            1 / next_sweep.choices,
        )
        prob_sums += next_sweep.sampler.contexts.predictive(
            bigrams["customers"],
            shard[f"sample {next_sweep.number - 1} of dishes"]["tables"],
            context_counts,
            word_stats["own_tables"][bigrams["context"]],
            parent_probs[bigrams["word"]],
        )
    log_probs = np.log10(prob_sums / len(after_samples)).astype(np.float32)
    yield shard.reply(
        "chances", requests, log10=log_probs[requests["step_to_dish"].cumsum()]
    )


def _score_block(groups: int, smoothed_tokens: float, inbox: Inbox) -> pa.Table:
    block = _Block(inbox)
    texts = block.texts
    bounds = sizes_to_bounds(block.texts["length"])
    bigram_log_probs = inbox.answers("chances", block.shards(groups))["log10"].astype(
        float
    )
    return pa.table(
        {
            "doc_id": pa.array(texts["doc_id"], mask=texts["lacks_id"]),
            "n_tokens": texts["length"],
            "n_known": row_sums(np.sign(block.word_counts), bounds),
            "base_score": row_sums(
                np.log10((block.word_counts + 1) / smoothed_tokens), bounds
            ),
            "score": row_sums(bigram_log_probs[block.dish_of_token], bounds),
        }
    )


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, and the pair index of each row."""
    pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
    return (pairs >> 32).astype(np.uint32), pairs.astype(np.uint32), inverse


def _sum_by_slot(
    slots: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(slots, values, min_length).astype(np.int64)
