"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference time, each text is
split into windows, and the window probabilities are averaged, weighted by byte length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from askline.llm.batches import (
    to_bytes_and_offsets,
    map_texts,
    positions_within_runs,
    start_offsets,
)
from askline.llm.byte_network import PADDING, ByteNetwork
from askline.operators.frames import aggregate, select_columns
from askline.operators.lookup import Lookup

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_MIN_CROP_LENGTH = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for sampling, network architecture and the training schedule.

    About ``per_language`` documents are sampled per language, up to ``sample_limit`` in total.
    Each contributes an excerpt of up to ``excerpt_chars`` characters from a pseudorandom offset. Only
    these excerpts are collected to the driver, where the network is trained.
    """

    per_language: int = 2_000
    sample_limit: int = 100_000
    excerpt_chars: int = 512
    window_bytes: int = 64
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 12
    dimensions: int = 8
    steps: int = 600
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``languages`` holds the class labels; if it is empty, every text is undetermined."""

    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int

    @classmethod
    def fit(
        cls, documents: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, ignoring null labels and texts with no letters.

        Training is deterministic regardless of row order or partitioning. Duplicate rows each count,
        and empty input produces a model with no languages.
        """
        sample = _sample_excerpts(documents, settings)
        languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
        rng = np.random.default_rng(settings.seed)
        architecture = (
            settings.widths,
            settings.filters_per_width,
            settings.dimensions,
        )
        network = ByteNetwork.untrained(max(len(languages), 1), *architecture, rng)
        if len(languages) > 1:
            lr_schedule = np.linspace(
                settings.learning_rate, 0, settings.steps, endpoint=False
            ).tolist()
            network.train(
                _generate_training_batches(
                    sample["excerpt"].combine_chunks(), counts, settings, rng
                ),
                lr_schedule,
            )
        return cls(tuple(languages), network, settings.window_bytes)

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with the most likely language (``lang``) and its probability (``score``).

        Null texts and texts with no letters get ``und`` with score 0. Ties are broken by language name.
        Long texts are not truncated: every window contributes, weighted by its length.
        """
        predict_batch = partial(
            _predict,
            languages=self.languages,
            network=self.network,
            width=self.window_bytes,
        )
        return map_texts(text, predict_batch, "lang string, score double")

    def keep_recognised(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows whose text is in a known language with probability above ``min_score``. Columns are unchanged."""
        return documents.filter(self.predict("text")["score"] > min_score)


def _predict(
    texts: pa.Array, languages: tuple[str, ...], network: ByteNetwork, width: int
) -> pa.Array:
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
    sizes = np.diff(offsets)
    window_counts = np.maximum(-(-sizes // width), 1)
    starts = (
        np.repeat(offsets[:-1], window_counts)
        + positions_within_runs(window_counts) * width
    )
    lengths = np.minimum(np.repeat(offsets[1:], window_counts) - starts, width)
    weighted_probs = (
        network.probabilities(_extract_windows(data, starts, lengths, width))
        * lengths[:, None]
    )
    text_probs = (
        np.add.reduceat(weighted_probs, start_offsets(window_counts))
        / np.maximum(sizes, 1)[:, None]
    )
    is_known = pc.match_substring_regex(texts, _LETTER).to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    labels = pa.array([UNDETERMINED, *languages]).take(
        (text_probs.argmax(axis=1) + 1) * is_known
    )
    return pa.StructArray.from_arrays(
        [labels, np.minimum(text_probs.max(axis=1), 1) * is_known], ["lang", "score"]
    )


def _sample_excerpts(documents: DataFrame, settings: TrainingSettings) -> pa.Table:
    """Collect a stratified sample of excerpts, sorted by ``lang``.

    A document's ``rank`` is its expected position in a random ordering of the documents in its language.
    """
    labelled = documents.filter("lang IS NOT NULL").select("doc_id", "text", "lang")
    with_counts = Lookup.of(aggregate(labelled, ["lang"], documents="count(*)")).join(
        labelled, ["lang"]
    )
    hash_expr = f"xxhash64(doc_id, text, {settings.seed})"
    start = f"1 + pmod({hash_expr}, greatest(length(text) - {settings.excerpt_chars - 1}, 1))"
    excerpt = f"substring(text, INT({start}), {settings.excerpt_chars})"
    ranked = select_columns(
        with_counts,
        "lang",
        rank=f"({hash_expr} / pow(2, 64) + 0.5D) * documents",
        excerpt=excerpt,
    )
    sample_df = (
        ranked.filter(f"rank < {settings.per_language}")
        .orderBy("rank", "lang")
        .limit(settings.sample_limit)
    )
    sample = sample_df.toArrow()
    return sample.filter(pc.match_substring_regex(sample["excerpt"], _LETTER)).sort_by(
        "lang"
    )


def _generate_training_batches(
    excerpts: pa.Array,
    language_counts: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling languages uniformly. About half the windows are cropped to mimic short texts."""
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(excerpts))
    while True:
        labels = rng.integers(len(language_counts), size=settings.batch_windows)
        indices = start_offsets(language_counts)[labels] + rng.integers(
            language_counts[labels]
        )
        sizes = offsets[indices + 1] - offsets[indices]
        crop_lengths = rng.integers(
            _MIN_CROP_LENGTH, 2 * settings.window_bytes, size=len(indices)
        )
        lengths = np.minimum(np.minimum(crop_lengths, settings.window_bytes), sizes)
        starts = offsets[indices] + rng.integers(sizes - lengths + 1)
        yield _extract_windows(data, starts, lengths, settings.window_bytes), labels


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract a ``width``-byte window at each start offset, padding the positions beyond its length."""
    windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    windows[np.arange(width) >= lengths[:, None]] = PADDING
    return windows
