"""Nearest-neighbour search for comparable listings that avoids scoring a subject against its whole pool.

A subject's candidate pool is the listings of its property type in its town. It falls back to the town's
region if that pool is too small, or to the whole market if the town is unknown. The distance to a listing
is the relative area difference plus fixed penalties for rooms, furnishing and payment method.

Listings that match on everything but area are grouped into a ``cell``, and subjects likewise into a profile
(``kind``). The penalty is computed once per profile and cell, so the search within a cell is one-dimensional:

1. Sample a profile's nearest cells to give each subject a full set of initial candidates (``stand_ins``).
   The farthest one sets the search radius (``reach``): no listing beyond it can be in the top N.
2. Prune cells that the sample fully covers or whose minimum distance exceeds the radius.
3. Sort the subject's area among the areas of the remaining cells and score the nearest on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from askline.config import DEFAULTS, ValuationRules
from askline.functions.sql import array, case_when, number, struct
from askline.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    select_columns,
    union,
)
from askline.operators.lookup import Lookup
from askline.operators.ranking import RunningTotal, top_n_single_shuffle, running_totals
from askline.session import shuffle_width
from askline.sources.workspace import materialize
from askline.valuation.facts import MarketStats

COMPARABLE_COLUMNS = (
    "title",
    "town",
    "district",
    "submarket_or_compound",
    "property_type",
    "area_sqm",
    "bedrooms_num",
    "bathrooms_num",
    "price_egp",
    "price_per_sqm",
    "market_tier",
    "detail_url",
    "lat",
    "lon",
)

_TOWN, _REGION, _EVERYWHERE = "0", "1", "2"
_POOL_KEYS = ["scope", "place", "property_type"]
_ROOM_COLUMNS = ["bedrooms_num", "bathrooms_num"]
_ATTRIBUTE_COLUMNS = [*_ROOM_COLUMNS, "furnished", "payment_method"]
_PROFILE_KEYS = [*_POOL_KEYS, *_ATTRIBUTE_COLUMNS]
_POINT_KEYS = [*_PROFILE_KEYS, "area_sqm"]
_CELL_KEYS = ["scope", "cell"]
_SUBJECT_COLUMNS = ["subject_id", "area_sqm"]
_SAMPLED_AREAS = 32
# Distances are compared to nine decimals, so bounds need this tolerance to include ties.
_TIE_TOLERANCE = 2e-9
_DISTANCE = "(abs(listed_area - area_sqm) / area_sqm + penalty)"
_NEAREST_FIRST = [f"rint({_DISTANCE} * 1e9D)", "source_order"]


def nearest_listings(
    completed: DataFrame,
    stats: MarketStats,
    rules: ValuationRules = DEFAULTS.valuation,
    slack: float = 0.0,
) -> DataFrame:
    """Return ``subject_id``, ``list_rank``, ``source_order`` and ``similarity_score`` for each subject's comparables.

    Ties are broken by the lowest ``source_order``. Subjects with identical features share one search query.

    ``slack`` is the maximum extra distance allowed at each rank compared with an exact search. It shrinks the
    search radius, so subjects whose initial candidates are close enough skip the search, and it lets subjects
    with similar areas share a query. Each rank is affected by at most one of these two approximations.
    """
    scope = case_when(
        [
            (f"segment_size >= {rules.comparables}", _TOWN),
            ("home_region IS NOT NULL", _REGION),
        ],
        _EVERYWHERE,
    )
    subjects = with_columns(
        completed, scope=scope, place=f"array(town, home_region, '')[{scope}]"
    )
    subjects = materialize(subjects.selectExpr("subject_id", *_POINT_KEYS))
    profiles = materialize(aggregate(subjects, _PROFILE_KEYS, kind="min(subject_id)"))
    points = _build_search_points(
        _with_imputed_rooms(stats.listings, stats), profiles, rules
    )
    cells = _cells(points)
    cell_penalties = materialize(_with_penalty(cells, profiles, rules))
    cell_points = cells.part("true", *_PROFILE_KEYS, "cell", "areas").join(
        points, _PROFILE_KEYS, "inner"
    )
    cell_points = materialize(
        select_columns(
            cell_points,
            *_CELL_KEYS,
            "area_sqm",
            "listings",
            sampled="array_contains(areas, area_sqm)",
        )
    )
    nearest_cells = top_n_single_shuffle(
        cell_penalties, ["penalty", "cell"], 2 * rules.comparables, ["kind"]
    )
    initial_candidates = materialize(
        _with_sampled_neighbours(
            subjects, nearest_cells, cell_points.filter("sampled"), rules.comparables
        )
    )
    remaining_cells = cell_penalties.join(
        nearest_cells.filter("fully_sampled"), ["kind", "cell"], "anti"
    )

    radius = f"coalesce(get(stand_ins, {rules.comparables - 1}).distance, double('inf')) - {number(slack)}"
    pending_subjects = select_columns(
        initial_candidates, *_SUBJECT_COLUMNS, "kind", reach=radius
    ).filter("reach >= 0")
    pending_subjects = with_columns(
        pending_subjects, area_class=_area_bucket_expr(slack)
    )
    area_factor = "sqrt(max(area_sqm) / min(area_sqm))"
    midpoint_aggs = {
        "asked_area": f"min(area_sqm) * {area_factor}",
        "asked_reach": f"(1 + max(reach)) * {area_factor} - 1",
    }
    queries = Lookup.of(
        aggregate(
            pending_subjects,
            ["kind", "area_class"],
            question="min(subject_id)",
            **midpoint_aggs,
        )
    )
    probes = _candidate_cells(
        queries.renamed(asked_area="area_sqm", asked_reach="reach").frame,
        remaining_cells,
    )
    query_results = Lookup.of(
        _closest(probes, cell_points.drop("sampled"), rules.comparables)
    )
    subject_matches = query_results.join(
        queries.join(pending_subjects, ["kind", "area_class"], "inner"),
        ["question"],
        "inner",
    )

    candidates = union(
        [
            subject_matches,
            initial_candidates.selectExpr(*_SUBJECT_COLUMNS, "inline(stand_ins)"),
        ]
    )
    candidates = candidates.select(
        *_SUBJECT_COLUMNS, "listed_area", "penalty", "source_order"
    ).repartition("subject_id")
    ranked = top_n_single_shuffle(
        candidates.distinct(), _NEAREST_FIRST, rules.comparables, ["subject_id"]
    )
    return select_columns(
        ranked,
        "subject_id",
        "list_rank",
        "source_order",
        similarity_score=f"1 / (1 + {_DISTANCE})",
    )


def with_listing_details(
    nearest: DataFrame, tiered: DataFrame, stats: MarketStats
) -> DataFrame:
    """Add ``COMPARABLE_COLUMNS`` to the ``nearest_listings`` result, filling null room counts with the market median."""
    details = _with_imputed_rooms(tiered, stats).selectExpr(
        "source_order", *COMPARABLE_COLUMNS
    )
    listing_keys = Lookup.of(nearest.selectExpr("source_order").distinct())
    matched_details = listing_keys.join(
        details, ["source_order"], "semi", balanced=True
    )
    return Lookup.of(matched_details).join(nearest, ["source_order"], "inner")


def _with_imputed_rooms(listings: DataFrame, stats: MarketStats) -> DataFrame:
    return with_columns(
        listings,
        **{
            name: f"coalesce({name}, {number(stats.overall[name])})"
            for name in _ROOM_COLUMNS
        },
    )


def _build_search_points(
    listings: DataFrame, profiles: DataFrame, rules: ValuationRules
) -> DataFrame:
    """Return one row per cell and distinct area in the subjects' pools, with its candidate ``listings``.

    Listings at the same point always tie on distance, so only the first N by ``source_order`` are kept.
    """
    pools = (
        {"scope": _TOWN, "place": "town"},
        {"scope": _REGION, "place": "market_region"},
        {"scope": _EVERYWHERE, "place": "''"},
    )
    pool_listings = explode_variants(
        listings,
        ["source_order", "property_type", *_ATTRIBUTE_COLUMNS, "area_sqm"],
        pools,
    )
    candidates = Lookup.of(profiles.selectExpr(*_POOL_KEYS).distinct()).join(
        pool_listings, _POOL_KEYS, "semi"
    )
    earliest = top_n_single_shuffle(
        candidates, ["source_order"], rules.comparables, _POINT_KEYS
    )
    return materialize(
        aggregate(
            earliest, _POINT_KEYS, listings="sort_array(collect_list(source_order))"
        )
    )


def _cells(points: DataFrame) -> Lookup:
    """Return each cell's id, area range and a sorted sample of its distinct observed areas."""
    quantiles = array(number((i + 0.5) / _SAMPLED_AREAS) for i in range(_SAMPLED_AREAS))
    return Lookup.of(
        aggregate(
            points,
            _PROFILE_KEYS,
            cell="min(array_min(listings))",
            distinct_areas="count(*)",
            smallest="min(area_sqm)",
            largest="max(area_sqm)",
            areas=f"array_distinct(approx_percentile(area_sqm, {quantiles}, 200))",
        )
    )


def _with_penalty(
    cells: Lookup, profiles: DataFrame, rules: ValuationRules
) -> DataFrame:
    """Join each subject profile to every cell in its pool and compute the ``penalty`` for each pair."""
    penalty = (
        f"{number(rules.bedroom_weight)} * abs(bedrooms_num - cell_bedrooms_num)"
        f" + {number(rules.bathroom_weight)} * abs(bathrooms_num - cell_bathrooms_num)"
        f" + IF(furnished = cell_furnished, 0D, {number(rules.furnished_weight)})"
        f" + IF(payment_method = cell_payment_method, 0D, {number(rules.payment_weight)})"
    )
    pairs = cells.renamed(**{name: f"cell_{name}" for name in _ATTRIBUTE_COLUMNS}).join(
        profiles, _POOL_KEYS, "inner"
    )
    output_columns = (*_PROFILE_KEYS, "kind", "cell", "smallest", "largest")
    return select_columns(
        pairs,
        *output_columns,
        fully_sampled="size(areas) = distinct_areas",
        penalty=penalty,
    )


def _with_sampled_neighbours(
    subjects: DataFrame, nearest_cells: DataFrame, sampled: DataFrame, count: int
) -> DataFrame:
    """Return each subject's ``kind`` and ``stand_ins``: its ``count`` closest samples from ``nearest_cells``, sorted."""
    sampled_points = Lookup.stored(
        select_columns(sampled, *_CELL_KEYS, "area_sqm", "listings")
    ).join(nearest_cells, _CELL_KEYS, "inner")
    points = "collect_list(struct(area_sqm AS area, penalty, listings))"
    samples = Lookup.of(
        aggregate(sampled_points, [*_PROFILE_KEYS, "kind"], points=points)
    )
    distance = "(abs(point.area - area_sqm) / area_sqm + point.penalty)"
    sort_key = f"rint({distance} * 1e9D)"
    # The top N listings are all in the top N points, ordered by distance and then by first listing.
    sorted_points = f"sort_array(transform(points, point -> {struct(rank=sort_key, first='point.listings[0]', point='point')}))"
    listing = struct(
        rank=sort_key,
        source_order="id",
        distance=distance,
        listed_area="point.area",
        penalty="point.penalty",
    )
    listings = f"transform(slice({sorted_points}, 1, {count}).point, point -> transform(point.listings, id -> {listing}))"
    neighbours = f"slice(sort_array(flatten({listings})), 1, {count})"
    return select_columns(
        samples.join(subjects, _PROFILE_KEYS, "inner"),
        *_SUBJECT_COLUMNS,
        "kind",
        stand_ins=neighbours,
    )


def _area_bucket_expr(slack: float) -> str:
    """Build an expression that buckets areas on a log scale. Each bucket is searched at its geometric midpoint.

    Scaling an area by a factor f changes every 1 + distance by at most a factor f. The distance error at each
    rank is therefore at most (1 + reach) * (f * f - 1), and the bucket width keeps that within ``slack``.
    """
    bucket_width = f"log1p({number(slack)} / pow(1.5D, ceil(log(1.5D, 1 + reach))))"
    return f"concat({bucket_width}, ' ', IF({bucket_width} > 0, rint(ln(area_sqm) / {bucket_width}), area_sqm))"


def _candidate_cells(queries: DataFrame, cell_penalties: DataFrame) -> DataFrame:
    """Return the cells that may contain a listing within each query's search radius (``reach``).

    A profile's cells are bucketed by penalty on a log2 scale (``ring``), so a query joins only the buckets in range.
    """
    bucket_template = "floor(log2(1 + 8 * least({}, 1e3D)))"
    max_distance = f"reach + {number(_TIE_TOLERANCE)}"
    bucketed_cells = select_columns(
        cell_penalties,
        "kind",
        *_CELL_KEYS,
        "smallest",
        "largest",
        "penalty",
        ring=bucket_template.format("penalty"),
    )
    query_buckets = with_columns(
        queries, ring=f"explode(sequence(0L, {bucket_template.format(max_distance)}))"
    )
    lower_bound = (
        "penalty + greatest(smallest - area_sqm, area_sqm - largest, 0D) / area_sqm"
    )
    probes = (
        Lookup.of(bucketed_cells)
        .join(query_buckets, ["kind", "ring"], "inner")
        .filter(f"{lower_bound} <= {max_distance}")
    )
    return probes.selectExpr(*_CELL_KEYS, "area_sqm", "question", "reach", "penalty")


def _closest(probes: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest listings for each query, searching the points on either side of its probes."""
    merged = materialize(
        running_totals(
            union([points, probes]),
            "area_sqm",
            _CELL_KEYS,
            points=RunningTotal("int(question IS NULL)"),
        )
    )
    indexed_points = select_columns(
        merged.filter("question IS NULL"),
        *_CELL_KEYS,
        "listings",
        position="points_upto",
        listed_area="area_sqm",
    )
    first = f"greatest(points_upto - {count - 1}, 1)"
    last = f"least(points_upto + {count}, points_total)"
    indexed_probes = merged.filter("question IS NOT NULL").repartition(
        shuffle_width(probes.sparkSession), "question"
    )
    neighbours = select_columns(
        indexed_probes,
        *_CELL_KEYS,
        "question",
        "area_sqm",
        "reach",
        "penalty",
        position=f"explode(sequence({first}, {last}))",
    )
    pairs = Lookup.stored(indexed_points).join(
        neighbours, [*_CELL_KEYS, "position"], "inner"
    )
    within_radius = pairs.filter(f"{_DISTANCE} <= reach + {number(_TIE_TOLERANCE)}")
    output_columns = ("question", "listed_area", "penalty")
    candidates = select_columns(
        within_radius, *output_columns, "area_sqm", source_order="explode(listings)"
    )
    return top_n_single_shuffle(
        candidates, _NEAREST_FIRST, count, ["question"]
    ).selectExpr(*output_columns, "source_order")
