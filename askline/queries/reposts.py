"""Queries for detecting and removing reposts (duplicate adverts for the same property)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askline.plans.preparation import export_deduplicated
from askline.queries import inputs
from askline.reposts.blocks import candidate_rows, candidate_texts
from askline.reposts.exact import OUTCOME_COLUMNS
from askline.reposts.families import cluster_members, rule_impact
from askline.reposts.rules import STRONG
from askline.reposts.similarity import TextMatches
from askline.reposts.spanning import spanning_matches


def remove_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and audit placeholders and exact-text reposts, and return each advert's outcome and canonical advert."""
    flagged_adverts = export_deduplicated(
        inputs.scrape(spark, data_dir), inputs.create_outputs(spark, "reposts")
    )
    return flagged_adverts.selectExpr("source_order", "listing_id", *OUTCOME_COLUMNS)


def repost_candidate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverts that match another on all ten blocking fields, and write them and their blocks to audit tables."""
    outputs = inputs.create_outputs(spark, "reposts")
    candidates = outputs.write(
        "candidate_rows", candidate_rows(inputs.scrape(spark, data_dir))
    )
    outputs.write(
        "candidate_groups",
        candidates.filter("source_order = block_id").selectExpr(
            "block_id", "block_size"
        ),
    )
    return candidates


def similar_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all advert pairs within each block whose text matches under the exact, strong or balanced rule."""
    return TextMatches.find(
        candidate_texts(inputs.scrape(spark, data_dir))
    ).advert_pairs()


def approx_repost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only exact and strong pairs; stricter thresholds prune large blocks far more, with no loss of recall."""
    matches = TextMatches.find(candidate_texts(inputs.scrape(spark, data_dir)), STRONG)
    return matches.advert_pairs().selectExpr("left_order", "right_order", "match_rule")


def repost_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components under the strong and balanced rules, and select a canonical advert for each."""
    return cluster_members(
        spanning_matches(candidate_texts(inputs.scrape(spark, data_dir)))
    )


def repost_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many adverts the exact, strong, balanced and broad rules would each remove."""
    scrape = inputs.scrape(spark, data_dir)
    return rule_impact(scrape, spanning_matches(candidate_texts(scrape)))
