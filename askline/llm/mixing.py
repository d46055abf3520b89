"""Mix sources according to target weights, as shuffled shards of fixed-size word blocks.

Each source's documents are concatenated and split into blocks. A splitting tree divides the source's
exact block quota among the shards, and each shard samples its share from a permutation of all the source's
blocks. No block is sampled twice until every block has been sampled once. The last draw is truncated, so
the overall word counts are exact, and the mix is unbiased within every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askline.llm.documents import DOCUMENT_KEY, join_decisions, select_with_document_key
from askline.llm.scratch import store
from askline.llm.splitting_tree import SplittingTree
from askline.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    select_columns,
)
from askline.session import shuffle_width

# The sources table is built on the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000
_MIN_SHARDS = 8
_DOCUMENT_SOURCE_KEY = (*DOCUMENT_KEY, "source_no")
_WORD_COUNT_EXPR = r"BIGINT(regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+'))"
_SOURCES_SCHEMA = (
    "source_no bigint, name string, source_size bigint, target double, quota bigint,"
    " offer bigint, inverse_stride bigint, shift bigint"
)


@dataclass(frozen=True)
class MixSettings:
    """Configuration for a data mix.

    ``weights`` maps sources to weights, with missing sources defaulting to zero; a sequence is assigned
    round-robin to the sources in code point order, nulls last. The mix has ``total`` times the corpus
    word count, and no source contributes more than ``max_repeats`` times its own word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_repeats: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sized`` has one row per document, with its word ``offset`` within its source. ``draws`` has one
    row per ``draw`` from a source: the sampled ``block``, its ``shard`` and its ``slot`` in that shard.
    """

    recipe: MixSettings
    sized: DataFrame
    draws: DataFrame

    @property
    def spans(self) -> DataFrame:
        """The spans to read, by ``shard`` and ``position``: ``words`` words of ``doc_id``, starting at ``first_word``."""
        block_words = self.recipe.block_words
        blocks_expr = f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words}))"
        sampled_df = with_columns(
            with_columns(self.sized.filter("size > 0"), block=blocks_expr).join(
                self.draws, ["source_no", "block"]
            ),
            begin=f"greatest(offset, block * {block_words})",
            repeat="draw DIV offer",
            still_wanted=f"quota - draw DIV offer * source_size - draw % offer * {block_words}",
        )
        spans_df = select_columns(
            sampled_df,
            *_DOCUMENT_SOURCE_KEY,
            "doc_id",
            "source",
            "size",
            "repeat",
            "shard",
            first_word="begin - offset",
            words=f"least(offset + size, block * {block_words} + least(still_wanted, {block_words})) - begin",
            position=f"slot * {block_words} + begin % {block_words}",
        )
        return spans_df.filter("words > 0")

    def usage(self) -> DataFrame:
        """Return per document: ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``source``, ``shards``."""
        usage_df = aggregate(
            self.spans,
            _DOCUMENT_SOURCE_KEY,
            taken="sum(words)",
            shards="sort_array(collect_set(shard))",
        )
        return select_columns(
            self.sized.join(usage_df, list(_DOCUMENT_SOURCE_KEY), "left"),
            "doc_id",
            "size",
            "source_size",
            "target",
            taken="coalesce(taken, 0)",
            source="source",
            shards="coalesce(shards, array())",
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the mix as whole rows of ``documents``, one per repeat, in read order within each shard.

        Documents are ordered by when the block containing their middle word is drawn, then assigned to draws
        sequentially. Each source is therefore within half a document of its target.
        """
        block_words = self.recipe.block_words
        midpoint_blocks_df = with_columns(
            self.sized.filter("size > 0"),
            block=f"(offset + size DIV 2) DIV {block_words}",
        )
        inverse_permutation_expr = "BIGINT(pmod(CAST(block - shift AS DECIMAL(18)) * inverse_stride, offer - 1))"
        reordered_df = with_columns(
            _assign_offsets(
                midpoint_blocks_df,
                lot=f"IF(block = offer - 1, block, {inverse_permutation_expr}) * ({2**63 - 1} DIV offer)",
            ),
            middle="offset + size DIV 2",
            repeat=f"explode(sequence(0, {self.recipe.max_repeats - 1}))",
        )
        sampled_df = reordered_df.filter("repeat * source_size + middle < quota")
        assigned_df = with_columns(
            sampled_df, draw=f"repeat * offer + middle DIV {block_words}"
        ).join(self.draws, ["source_no", "draw"])
        positions_df = select_columns(
            assigned_df,
            *DOCUMENT_KEY,
            "source",
            "shard",
            position=f"slot * {block_words} + middle % {block_words}",
        )
        joined_df = join_decisions(documents, store(positions_df))
        sharded_df = (
            joined_df.filter("document.source <=> source")
            .select("shard", "position", "document")
            .repartition("shard")
        )
        return (
            sharded_df.dropDuplicates(["shard", "position"])
            .sortWithinPartitions("shard", "position")
            .select("document.*")
        )


def plan_mix(documents: DataFrame, settings: MixSettings) -> MixPlan:
    """Plan a mix of documents that have a ``source`` column. The plan depends only on the rows and the settings.

    A document's size is its word count, so a null or empty text contributes nothing, and a very long one spans
    many blocks. Null is treated as a regular source. Rows with the same id, text and source count as one
    document. An empty input produces an empty mix, and more than ``MAX_SOURCES`` sources raise a ``ValueError``.
    """
    spark = documents.sparkSession
    doc_sizes_df = store(
        select_with_document_key(
            documents, "doc_id", "source", size=_WORD_COUNT_EXPR
        ).distinct()
    )
    sizes = _source_sizes(doc_sizes_df)
    targets = capped_targets(
        list(sizes.values()),
        _resolve_weights(settings, list(sizes)),
        settings.total,
        settings.max_repeats,
    )
    block_counts = tuple(_count_draws(size, size, settings) for size in sizes.values())
    quotas = tuple(
        _count_draws(round(target), size, settings)
        for target, size in zip(targets, sizes.values())
    )
    tree = SplittingTree(
        quotas,
        block_counts,
        max(math.ceil(sum(quotas) / settings.shard_blocks), _MIN_SHARDS),
        settings.seed,
    )
    source_rows = []
    for source_no, ((name, size), target, num_blocks) in enumerate(
        zip(sizes.items(), targets, block_counts)
    ):
        stride, shift = tree.permutation(source_no)
        inverse_stride = pow(stride, -1, max(num_blocks - 1, 1))
        source_rows.append(
            (
                source_no,
                name,
                size,
                float(target),
                round(target),
                num_blocks,
                inverse_stride,
                shift,
            )
        )
    doc_sizes_df = doc_sizes_df.join(
        F.broadcast(create_local_df(spark, source_rows, _SOURCES_SCHEMA)),
        F.expr("source <=> name"),
    ).drop("name")
    return MixPlan(
        settings,
        store(_assign_offsets(doc_sizes_df, lot="xxhash64(doc_order, text_hash)")),
        _generate_draws(spark, tree),
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[Fraction]:
    """Allocate ``total * sum(sizes)`` by weight, redistributing any excess over ``max_repeats`` times a source's size."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(total) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _count_draws(num_words: int, source_size: int, settings: MixSettings) -> int:
    """Count the blocks needed for ``num_words`` words of a source, where each epoch may end with a partial block."""
    epochs, remainder = divmod(num_words, max(source_size, 1))
    return epochs * -(-source_size // settings.block_words) + -(
        -remainder // settings.block_words
    )


def _source_sizes(doc_sizes_df: DataFrame) -> dict[str | None, int]:
    """Return the word count of each source, in code point order with nulls last."""
    rows = (
        aggregate(doc_sizes_df, ["source"], words="sum(size)")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group the small ones first"
        )
    return dict(
        sorted(rows, key=lambda row: (row["source"] is None, row["source"] or ""))
    )


def _resolve_weights(
    settings: MixSettings, sources: Sequence[str | None]
) -> list[float]:
    if isinstance(settings.weights, Mapping):
        return [settings.weights.get(source, 0) for source in sources]
    return list(islice(cycle(settings.weights), len(sources)))


def _assign_offsets(doc_sizes_df: DataFrame, lot: str) -> DataFrame:
    """Add ``offset``, the number of words before each document in its source, in ascending order of the sort key ``lot``.

    Sort keys are spread over the 64-bit range, so their high bits split even the largest source into balanced buckets.
    """
    bucket_bits = (4 * shuffle_width(doc_sizes_df.sparkSession)).bit_length()
    keyed_df = with_columns(doc_sizes_df, lot=lot)
    bucketed_df = with_columns(keyed_df, slice=f"shiftright(lot, {64 - bucket_bits})")
    bucket_offsets_df = select_columns(
        aggregate(bucketed_df, ["source_no", "slice"], words="sum(size)"),
        "source_no",
        "slice",
        earlier="sum(words) OVER (PARTITION BY source_no ORDER BY slice) - words",
    )
    local_offset_expr = "sum(size) OVER (PARTITION BY source_no, slice ORDER BY lot, doc_order, text_hash) - size"
    offsets_df = with_columns(
        bucketed_df.join(bucket_offsets_df, ["source_no", "slice"]),
        offset=f"earlier + {local_offset_expr}",
    )
    return offsets_df.drop("lot", "slice", "earlier")


def _generate_draws(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    """Build the ``draws`` table of a mix. Each task computes its own shards independently."""

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            if samples := tree.blocks(shard):
                sources, draws, blocks = zip(*samples)
                position_columns = {
                    "shard": [shard] * len(samples),
                    "slot": range(len(samples)),
                }
                yield pa.record_batch(
                    {
                        "source_no": sources,
                        "draw": draws,
                        "block": blocks,
                        **position_columns,
                    }
                )

    shards_df = spark.range(
        tree.shards, numPartitions=min(tree.shards, shuffle_width(spark))
    )
    # Without the hint, Spark would estimate this table's size from the small list of shards and broadcast it.
    return shards_df.mapInArrow(
        sample_shards, "source_no long, draw long, block long, shard long, slot long"
    ).hint("shuffle_hash")
