"""Top-k retrieval on one shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

A query's posting lists are scanned in descending impact order. Each candidate document is looked up in
all other lists by random access, and those positions are also marked as seen. A list's *best position* is
the end of its contiguous prefix of seen positions. It is often far beyond the last position scanned, so the
impacts that follow the best positions give a tighter upper bound on the scores of unseen documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from askline.llm.batches import positions_within_runs, start_offsets


class Ranking(NamedTuple):
    """The top-k ``documents``, their ``scores`` and the number of candidates evaluated (``scored``)."""

    documents: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Inverted index with posting lists sorted by descending impact. Term and document IDs are zero-based."""

    def __init__(
        self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Build the index. Postings must be distinct and have positive impacts."""
        order = np.lexsort((-impacts, terms))
        self._terms = terms[order]
        self._documents = documents[order]
        self._impacts = impacts[order]
        keys = _pack_posting_key(self._terms, self._documents)
        self._position_of_key = np.argsort(keys)
        self._keys = keys[self._position_of_key]

    def best(self, terms: np.ndarray, k: int) -> Ranking:
        """Return the top k documents by total impact over distinct ``terms``, breaking ties by lowest ID.

        The search terminates early only when the upper bound is strictly below the k-th score: if they
        are equal, an unseen document could still win the tie-break.
        """
        starts, stops = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        terms, starts, lengths = (
            values[stops > starts] for values in (terms, starts, stops - starts)
        )
        # Each list's seen flags end with a sentinel that is never set.
        seen_offsets = start_offsets(lengths + 1)
        seen = np.zeros(lengths.sum() + len(terms), bool)
        best_positions = np.zeros_like(lengths)
        ranking = Ranking(np.empty(0, np.int64), np.empty(0, np.int64), 0)
        block_size = k
        while upper_bound := self._impacts[
            (starts + best_positions)[best_positions < lengths]
        ].sum():
            if len(ranking.scores) == k and upper_bound < ranking.scores[-1]:
                break
            scan_lengths = np.minimum(lengths - best_positions, block_size)
            scan_positions = np.repeat(
                best_positions, scan_lengths
            ) + positions_within_runs(scan_lengths)
            unseen = ~seen[np.repeat(seen_offsets, scan_lengths) + scan_positions]
            candidates = np.unique(
                self._documents[
                    (np.repeat(starts, scan_lengths) + scan_positions)[unseen]
                ]
            )
            positions, is_match = self._look_up(terms, candidates)
            seen[(positions + (seen_offsets - starts)[:, None])[is_match]] = True
            best_positions += [
                seen[offset:].argmin()
                for offset in (seen_offsets + best_positions).tolist()
            ]

            documents = np.append(ranking.documents, candidates)
            scores = np.append(
                ranking.scores, (self._impacts[positions] * is_match).sum(axis=0)
            )
            top_k = np.lexsort((documents, -scores))[:k]
            ranking = Ranking(
                documents[top_k], scores[top_k], ranking.scored + len(candidates)
            )
            block_size += block_size // 2 + 1
        return ranking

    def _look_up(
        self, terms: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a global posting position for each (term, document) pair, and a mask of the pairs that exist."""
        lookup_keys = _pack_posting_key(terms[:, None], documents)
        indices = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        return self._position_of_key[indices], self._keys[indices] == lookup_keys


def _pack_posting_key(terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
    return terms.astype(np.int64) << 32 | documents
