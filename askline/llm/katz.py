"""Score documents with a Katz backoff language model (Katz, 1987).

For a token w following context h, where h' is h without its first token:

    P(w | h) = discounted(c(h w)) / total(h)    if h w was seen,
    P(w | h) = backoff(h) x P(w | h')           otherwise.

Small counts use Good-Turing discounting, and ``backoff(h)`` normalises the distribution for h to sum
to one. No training n-grams are pruned. Counts and weights are stored in sharded tables and joined
to the text; only a few totals per order are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from askline.functions.sql import array
from askline.llm.batches import start_offsets
from askline.llm.ngrams import BLOCK_SCHEMA, TokenBlock, before, ngram_key, map_blocks
from askline.llm.packets import (
    Arrays,
    Row,
    ShardedTable,
    sum_by_key,
    compress,
    decompress,
    concat_packets,
    join_blocks,
    flat_map_rows,
    to_packets,
)
from askline.llm.scratch import store, stored, write_table
from askline.operators.frames import aggregate, with_columns, collect_single_row
from askline.session import shuffle_width
from askline.sources import files

# Counts above this threshold are considered reliable and are not discounted.
_MAX_DISCOUNTED_COUNT = 5
_TEXT_BYTES_PER_SHARD = 8 << 20
# An n-gram is represented by three keys: context (drops the last token), suffix (drops the first), middle (drops both).
_NGRAM_FIELDS = ("context", "suffix", "middle", "count")
_NGRAMS_SCHEMA = (
    "n bigint, shard bigint, context binary, suffix binary, middle binary, count binary"
)


@dataclass(frozen=True)
class GlobalEstimates:
    """Corpus-level model statistics.

    ``tokens`` and ``vocabulary`` are the total and distinct token counts of the training text.
    ``discounts[n - 1][c]`` is the discount factor for an n-gram seen c times; the last entry applies
    to all larger counts. ``spare`` is the count mass freed by discounting unigrams, which is spread
    evenly over ``vocabulary`` + 1 out-of-vocabulary words.
    """

    tokens: int
    vocabulary: int
    spare: float
    discounts: list[list[float]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given word counts."""
        total, unseen_mass = _reserve_unseen_mass(self.tokens, self.spare)
        return (
            np.where(
                counts > 0,
                self.discounted(1, counts),
                unseen_mass / (self.vocabulary + 1),
            )
            / total
        )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as one sharded table per n-gram order.

    ``tables[n - 1]`` holds each n-gram's ``count`` and, below the highest order, its ``total`` and ``backoff``.
    """

    estimates: GlobalEstimates
    tables: list[ShardedTable]

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 2) -> KatzModel:
        """Fit a model on all n-grams up to ``order``. Null text is treated as empty; duplicate rows each count."""
        text_bytes = (
            collect_single_row(aggregate(documents, size="sum(octet_length(text))"))[
                "size"
            ]
            or 0
        )
        shards = max(
            math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD),
            shuffle_width(documents.sparkSession),
        )
        packets = map_blocks(
            documents, partial(_count_block, order=order, shards=shards), _NGRAMS_SCHEMA
        )
        schema = f"{_NGRAMS_SCHEMA}, seen bigint, tally array<bigint>"
        with stored(
            packets.groupBy("n", "shard").applyInArrow(_count_shard, schema)
        ) as ngrams:
            estimates = _compute_estimates(ngrams, order)
            by_order = [
                ngrams.filter(f"n = {n}").select("shard", *_NGRAM_FIELDS)
                for n in range(1, order + 1)
            ]
            counts = (
                flat_map_rows(
                    df, _add_ngram_keys, "shard bigint, key binary, count binary"
                )
                for df in by_order
            )
            tables = [ShardedTable(store(df), shards) for df in counts]
            for n in range(2, order + 1):
                tables[n - 2] = _with_backoffs(
                    by_order[n - 1], tables[: n - 1], estimates
                )
        return cls(estimates, tables)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every input row.

        ``score`` is the log10 probability of the text, including the end token. ``base_score`` is a unigram
        baseline with add-0.5 smoothing. Null or empty text is scored as just the end token, and empty input
        returns an empty result. A model fitted on no rows scores every text as 0.
        Very long texts are not truncated; each gets its own block.
        """
        blocks = map_blocks(documents, lambda block: [block.to_row()], BLOCK_SCHEMA)
        lookups = [
            (table, partial(_block_keys, order=n))
            for n, table in enumerate(self.tables, start=1)
        ]
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        with (
            stored(
                with_columns(blocks, block="monotonically_increasing_id()")
            ) as blocks,
            join_blocks(
                blocks, lookups, partial(_score_block, estimates=self.estimates), schema
            ) as scores,
        ):
            return store(scores)

    def save(self, root: str) -> None:
        """Write the model to ``root``, which must not already contain a model."""
        for n, table in enumerate(self.tables, start=1):
            write_table(table.frame, f"{root}/order={n}")
        manifest = {
            "shards": self.tables[0].shards,
            "estimates": asdict(self.estimates),
        }
        files.write_text(
            self.tables[0].frame.sparkSession,
            f"{root}/_model.json",
            json.dumps(manifest),
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> KatzModel:
        manifest = json.loads(files.read_text(spark, f"{root}/_model.json"))
        estimates = GlobalEstimates(**manifest["estimates"])
        frames = (
            spark.read.parquet(f"{root}/order={n}")
            for n in range(1, len(estimates.discounts) + 1)
        )
        # Older manifests store the shard count as the last entry of "route".
        shards = manifest["shards"] if "shards" in manifest else manifest["route"][-1]
        return cls(estimates, [ShardedTable(frame, shards) for frame in frames])


def good_turing_discounts(tally: Sequence[int]) -> list[float]:
    """Compute Katz discount factors for counts 0 through ``_MAX_DISCOUNTED_COUNT`` + 1.

    ``tally[c]`` is the number of n-grams that occur c times. A count is left undiscounted if these
    frequencies are too sparse or irregular to give a factor between 0 and 1.
    """
    discounts = [1.0] * (_MAX_DISCOUNTED_COUNT + 2)
    cutoff_mass = (_MAX_DISCOUNTED_COUNT + 1) * tally[_MAX_DISCOUNTED_COUNT + 1]
    for count in range(1, _MAX_DISCOUNTED_COUNT + 1):
        if tally[count] and cutoff_mass < tally[1]:
            good_turing_ratio = Fraction(
                (count + 1) * tally[count + 1], count * tally[count]
            )
            factor = (good_turing_ratio * tally[1] - cutoff_mass) / (
                tally[1] - cutoff_mass
            )
            discounts[count] = float(factor) if 0 < factor < 1 else 1.0
    return discounts


def _reserve_unseen_mass(
    total: np.ndarray | int, spare: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount for unseen events where discounting freed no mass, so no token has zero probability."""
    return total + (spare == 0), spare + (spare == 0)


def _ngram_keys(ngrams: Arrays) -> np.ndarray:
    return ngram_key(ngrams["context"], ngrams["suffix"])


def _count_block(block: TokenBlock, order: int, shards: int) -> Iterator[Row]:
    """Yield a block's distinct n-grams and their counts as packets, split by order and shard."""
    for n in range(1, order + 1):
        if n == 1:
            zero_keys = np.zeros_like(block.words)
            fields = (zero_keys, block.words, zero_keys, np.bincount(block.tokens))
        else:
            suffix = block.keys(n - 1)
            complete = block.reaches(n)
            middle = before(block.keys(n - 2)) if n > 2 else np.zeros_like(suffix)
            fields = (
                before(suffix)[complete],
                suffix[complete],
                middle[complete],
                np.ones(complete.sum(), np.int64),
            )
        aggregated = sum_by_key(
            ngram_key(*fields[:2]), dict(zip(_NGRAM_FIELDS, fields))
        )
        yield from (packet | {"n": n} for packet in to_packets(*aggregated, shards))


def _count_shard(packets: pa.Table) -> pa.Table:
    """Sum the n-gram counts for one order and shard, and build a histogram of the small counts."""
    rows = packets.to_pylist()
    ngrams = concat_packets(rows, *_NGRAM_FIELDS)
    _, ngrams = sum_by_key(_ngram_keys(ngrams), ngrams)
    tally = np.bincount(
        np.minimum(ngrams["count"], _MAX_DISCOUNTED_COUNT + 2),
        minlength=_MAX_DISCOUNTED_COUNT + 3,
    )
    compressed = {name: compress(values) for name, values in ngrams.items()}
    return pa.Table.from_pylist(
        [
            rows[0]
            | compressed
            | {"seen": int(ngrams["count"].sum()), "tally": tally.tolist()}
        ]
    )


def _compute_estimates(ngrams: DataFrame, order: int) -> GlobalEstimates:
    counts = range(_MAX_DISCOUNTED_COUNT + 3)
    totals = aggregate(
        ngrams,
        ["n"],
        seen="sum(seen)",
        tally=array(f"sum(tally[{count}])" for count in counts),
    )
    by_order = {row["n"]: row for row in totals.collect()}
    tallies = [
        by_order[n]["tally"] if n in by_order else [0] * len(counts)
        for n in range(1, order + 1)
    ]
    discounts = [good_turing_discounts(tally) for tally in tallies]
    unseen_mass = sum(
        count * tallies[0][count] * (1 - factor)
        for count, factor in enumerate(discounts[0])
    )
    return GlobalEstimates(
        by_order[1]["seen"] if by_order else 0, sum(tallies[0]), unseen_mass, discounts
    )


def _add_ngram_keys(shard: Row) -> list[Row]:
    return [
        shard
        | {"key": compress(_ngram_keys(concat_packets([shard], "context", "suffix")))}
    ]


def _with_backoffs(
    ngrams: DataFrame, lower_orders: Sequence[ShardedTable], estimates: GlobalEstimates
) -> ShardedTable:
    """Add ``total`` and ``backoff`` to the last table in ``lower_orders``, whose keys are the contexts of ``ngrams``.

    A context's n-grams are spread across all shards. Each shard emits three partial sums per context,
    so even the most frequent context never has its n-grams shuffled to a single task.
    """
    order = len(lower_orders) + 1
    shards = lower_orders[-1].shards

    def sum_by_context(shard: Row, found: list[Arrays]) -> Iterator[Row]:
        counts = decompress(shard["count"])
        suffix_counts = found[0]["count"]
        if order == 2:
            lower_order_probs = estimates.unigram(suffix_counts)
        else:
            lower_order_probs = (
                estimates.discounted(order - 1, suffix_counts) / found[1]["total"]
            )
        sums = {
            "total": counts,
            "spare": counts - estimates.discounted(order, counts),
            "covered": lower_order_probs,
        }
        keys, sums = sum_by_key(decompress(shard["context"]), sums)
        return to_packets(keys, {"key": keys, **sums}, shards)

    key_fns = (
        lambda shard: decompress(shard["suffix"]),
        lambda shard: decompress(shard["middle"]),
    )
    schema = "shard bigint, key binary, total binary, spare binary, covered binary"
    with join_blocks(
        with_columns(ngrams, block="shard"),
        list(zip(reversed(lower_orders), key_fns)),
        sum_by_context,
        schema,
    ) as sums:
        by_shard = (
            lower_orders[-1].frame.groupBy("shard").cogroup(sums.groupBy("shard"))
        )
        schema = "shard bigint, key binary, count binary, total binary, backoff binary"
        return ShardedTable(
            store(by_shard.applyInArrow(_normalise_shard, schema)), shards
        )


def _normalise_shard(table: pa.Table, packets: pa.Table) -> pa.Table:
    """Compute each context's backoff weight: its leftover mass divided by the lower-order mass of its unseen tokens."""
    (shard,) = table.to_pylist()
    keys = decompress(shard["key"])
    totals = np.zeros(len(keys), np.int64)
    backoffs = np.zeros(len(keys))
    if len(packets):
        sums = concat_packets(packets.to_pylist(), "key", "total", "spare", "covered")
        contexts, sums = sum_by_key(sums.pop("key"), sums)
        total, unseen_mass = _reserve_unseen_mass(sums["total"], sums["spare"])
        indices = np.searchsorted(keys, contexts)
        totals[indices], backoffs[indices] = total, unseen_mass / total / (
            1 - sums["covered"]
        )
    return pa.Table.from_pylist(
        [shard | {"total": compress(totals), "backoff": compress(backoffs)}]
    )


def _block_keys(row: Row, order: int) -> np.ndarray:
    return TokenBlock.of_row(row).keys(order)


def _token_probabilities(
    block: TokenBlock, found: list[Arrays], estimates: GlobalEstimates
) -> np.ndarray:
    """Compute token probabilities from the per-order lookup results. Unseen contexts back off with weight 1."""
    order, counts = len(found), found[-1]["count"]
    if order == 1:
        return estimates.unigram(counts)
    lower_order_probs = _token_probabilities(block, found[:-1], estimates)
    total = before(found[-2]["total"])
    backoff = before(found[-2]["backoff"])
    probs = np.where(
        counts > 0,
        estimates.discounted(order, counts) / np.maximum(total, 1),
        backoff * lower_order_probs,
    )
    return np.where(block.reaches(order) & (total > 0), probs, lower_order_probs)


def _score_block(
    row: Row, found: list[Arrays], estimates: GlobalEstimates
) -> Iterator[Row]:
    block = TokenBlock.of_row(row)

    def sum_by_document(values: np.ndarray) -> list:
        return np.add.reduceat(values, start_offsets(block.lengths)).tolist()

    word_counts = found[0]["count"]
    columns = {
        "doc_id": block.doc_ids,
        "n_tokens": block.lengths.tolist(),
        "n_known": sum_by_document(np.sign(word_counts)),
        "base_score": sum_by_document(
            np.log10(
                (word_counts + 0.5)
                / (estimates.tokens + 0.5 * (estimates.vocabulary + 1))
            )
        ),
        "score": sum_by_document(
            np.log10(_token_probabilities(block, found, estimates))
        ),
    }
    return (dict(zip(columns, values)) for values in zip(*columns.values()))
