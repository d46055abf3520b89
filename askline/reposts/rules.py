"""Title and description similarity thresholds for classifying two adverts as reposts."""

from __future__ import annotations

from typing import NamedTuple

from askline.functions.sql import case_when, text

FIELDS = ("title", "description")


class MatchCondition(NamedTuple):
    """A sufficient condition for a rule: the ``same`` field or code is equal and all ``close`` fields score >= ``floor``."""

    same: str | None
    close: tuple[str, ...]
    floor: int


class SimilarityThresholds(NamedTuple):
    """A rule's minimum similarity for both fields, for one if the other is identical, and with a shared reference code.

    The ``coded`` threshold must be met by both fields if ``coded_both`` is set, and otherwise by either.
    """

    name: str
    both: int
    one: int
    coded: int
    coded_both: bool

    @property
    def routes(self) -> list[MatchCondition]:
        coded_field_sets = (
            [FIELDS] if self.coded_both else [(field,) for field in FIELDS]
        )
        return [
            MatchCondition(None, FIELDS, self.both),
            *(
                MatchCondition(exact_field, (fuzzy_field,), self.one)
                for exact_field, fuzzy_field in (FIELDS, FIELDS[::-1])
            ),
            *(
                MatchCondition("code", fuzzy_fields, self.coded)
                for fuzzy_fields in coded_field_sets
            ),
        ]


STRONG = SimilarityThresholds("strong", both=95, one=90, coded=80, coded_both=True)
BALANCED = SimilarityThresholds("balanced", both=90, one=80, coded=70, coded_both=False)


def match_rule(same_reference: str) -> str:
    """Build a SQL expression for the strictest rule a pair satisfies (exact, strong or balanced), or null if none."""
    max_similarity = "greatest(title_similarity, description_similarity)"
    min_similarity = "least(title_similarity, description_similarity)"

    def build_predicate(thresholds: SimilarityThresholds) -> str:
        text_predicate = f"{min_similarity} >= {thresholds.both} OR ({max_similarity} = 100 AND {min_similarity} >= {thresholds.one})"
        return f"{text_predicate} OR ({same_reference} AND {min_similarity if thresholds.coded_both else max_similarity} >= {thresholds.coded})"

    fuzzy_branches = (
        (build_predicate(thresholds), text(thresholds.name))
        for thresholds in (STRONG, BALANCED)
    )
    return case_when([(f"{min_similarity} = 100", "'exact'"), *fuzzy_branches])
