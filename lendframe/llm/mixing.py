"""Mix sources to target weights following a curriculum, using only built-in Spark functions.

A source's schedule gives its weight at evenly spaced points of training, linearly interpolated. Its integral is the
source's overall weight and, scaled to the source's target, its cumulative demand in words at any point of training.
A source's documents are read in the same random order every epoch. Each is scheduled at the point where cumulative
demand reaches its midpoint, and its position is the cumulative demand of all sources at that point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendframe.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_keys,
    hash_non_text_columns,
    pack_documents,
    replicate_rows,
    stage_dataframe,
    unpack_documents,
)
from lendframe.operators.joins import lookup_join
from lendframe.operators.ordering import (
    hash_ranges,
    with_row_numbers,
    with_running_totals,
)

_WORD_PATTERN = r"\S+"
_ROW_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "other_columns"]
PLAN_KEY_COLUMNS = [*_ROW_KEY_COLUMNS, "draw"]


def assign_schedules_round_robin(
    docs: DataFrame, schedule_cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source`` and ``schedule``, assigned round-robin to sources sorted by code point, nulls last."""
    sources = stage_dataframe(
        docs.select(
            F.col("source").cast("string"), _source_key().alias("key")
        ).distinct(),
        "sources",
    )
    schedules = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedule_cycle]
    )
    schedule_index = ((F.col("number") - 1) % len(schedule_cycle)).cast("int")
    return with_row_numbers(sources, "number", order=["key"]).select(
        "source", schedules[schedule_index].alias("schedule")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``positions`` per row of ``docs``.

    ``schedules`` has one row per source, with columns ``source`` and ``schedule``. All schedules must have the same
    number of non-negative weights, at least two. ``budget`` times the corpus word count is allocated to the sources by
    weight. Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed until no
    target exceeds its cap. Documents are never split, so a source misses its target by at most half a document.
    ``positions`` holds the number of training words before each use of the row.

    Null is treated as a regular source, and a source without a schedule is not sampled. A null or empty text has size 0
    and is never selected. Duplicate rows and rows with null ids count as separate documents. The plan depends on the
    rows and the seed, not on row order or partitioning. It is materialized, with ``PLAN_KEY_COLUMNS`` as its unique key.
    """
    return stage_dataframe(
        _build_plan(docs, schedules, budget, max_repeats, seed), "mix-plan"
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per document use, range-sorted by ``position``."""
    return (
        plan.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "draw")
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 42,
    position_column: str | None = "position",
) -> DataFrame:
    """Sample and repeat rows according to ``plan_mix``, range-sorted by position. Add ``position_column`` if set."""
    plan = plan_mix(docs, schedules, budget=budget, max_repeats=max_repeats, seed=seed)
    packed_docs = pack_documents(
        docs, hash_non_text_columns(docs).alias("other_columns")
    ).dropDuplicates(_ROW_KEY_COLUMNS)
    planned_docs = lookup_join(
        plan.select(*PLAN_KEY_COLUMNS, "positions"),
        packed_docs,
        _ROW_KEY_COLUMNS,
        row_id="draw",
    )
    return unpack_documents(
        build_training_order(planned_docs),
        **({position_column: F.col("position")} if position_column else {}),
    )


def _source_key() -> Column:
    """Build a non-null key that preserves the sort order of ``source``, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))


def _build_plan(
    docs: DataFrame, schedules: DataFrame, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "The budget cannot be negative, and max_repeats must be at least 1."
        )
    doc_sizes = stage_dataframe(_compute_document_sizes(docs, seed), "document-sizes")
    sources = stage_dataframe(
        _aggregate_sources(doc_sizes, schedules), "source-weights"
    )
    schedule_length = _validate_schedule_length(sources)
    source_demands = _with_targets(sources, budget, max_repeats).select(
        "source_key",
        "source_size",
        "target",
        F.transform(
            "schedule", lambda weight: weight * F.try_divide("target", "weight")
        ).alias("rates"),
    )
    total_rates = source_demands.agg(
        *[F.sum(F.get("rates", i)) for i in range(schedule_length)]
    ).first()
    total_rates_col = F.lit([rate or 0.0 for rate in total_rates])

    doc_offsets = with_running_totals(
        doc_sizes,
        {"end": "size"},
        by=["source_key"],
        order=["draw", *_ROW_KEY_COLUMNS],
        ranges=hash_ranges(doc_sizes, "draw"),
    )
    joined = lookup_join(
        doc_offsets, source_demands, "source_key", row_id="draw", hot_keys_of=doc_sizes
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("end") - F.col("size") / 2,
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    positions = F.transform(
        selected_midpoints,
        lambda midpoint: _cumulative_demand(
            total_rates_col, _inverse_cumulative_demand(F.col("rates"), midpoint)
        ),
    )
    return joined.select(
        *PLAN_KEY_COLUMNS,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.transform(positions, lambda position: F.round(position).cast("long")).alias(
            "positions"
        ),
    )


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Replace each row's text with its word count and add ``draw``, a random sort key that differs across duplicates."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    rows = select_with_keys(
        docs,
        hash_non_text_columns(docs).alias("other_columns"),
        "doc_id",
        "source",
        word_count.alias("size"),
    )
    numbered_rows = replicate_rows(
        rows.groupBy(*rows.columns).count(), "count", "row_key"
    )
    return numbered_rows.withColumns(
        {
            "source_key": _source_key(),
            "draw": F.xxhash64(F.lit(seed), "row_key", "copy"),
        }
    )


def _aggregate_sources(doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    keyed_schedules = schedules.select(
        _source_key().alias("source_key"), F.col("schedule").cast("array<double>")
    )
    return (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(keyed_schedules, "source_key", "left")
        .withColumn(
            "weight",
            F.when(
                F.size("schedule") > 1,
                _cumulative_demand(F.col("schedule"), F.lit(1.0)),
            ).otherwise(0.0),
        )
    )


def _validate_schedule_length(sources: DataFrame) -> int:
    """Validate the schedules and return their common length."""
    min_length, max_length, has_invalid_weights, has_duplicate_sources = sources.agg(
        F.min(F.array_size("schedule")),
        F.max(F.array_size("schedule")),
        F.bool_or(
            F.exists(
                "schedule",
                lambda weight: weight.isNull()
                | (weight < 0)
                | (weight >= float("inf")),
            )
        ),
        F.count("*") > F.count_distinct("source_key"),
    ).first()
    if (
        has_invalid_weights
        or has_duplicate_sources
        or min_length != max_length
        or min_length in (0, 1)
    ):
        raise ValueError(
            "Give each source one schedule, with equally many weights: two or more, finite, not negative."
        )
    return max_length or 2


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * weight
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = remaining_words / uncapped_weight
        prev_capped_count = capped_count


def _cumulative_demand(rates: Column, progress: Column) -> Column:
    """Integrate the piecewise-linear curve through evenly spaced ``rates`` from 0 to ``progress``, in [0, 1]."""
    n_segments = F.size(rates) - 1

    def integrate_to(end: Column) -> Column:
        def add_segment_area(acc: Column, segment: Column) -> Column:
            fraction = F.least(
                F.greatest(end * n_segments - segment, F.lit(0.0)), F.lit(1.0)
            )
            return (
                acc
                + fraction
                * (
                    rates[segment]
                    + fraction * (rates[segment + 1] - rates[segment]) / 2
                )
                / n_segments
            )

        return F.aggregate(
            F.sequence(F.lit(0), n_segments - 1), F.lit(0.0), add_segment_area
        )

    # Bind progress to a lambda variable so it is evaluated once rather than once per segment.
    return F.transform(F.array(progress), integrate_to)[0]


def _inverse_cumulative_demand(rates: Column, demand: Column) -> Column:
    """Invert ``_cumulative_demand``: return the earliest training progress at which ``demand`` is reached."""
    n_segments = F.size(rates) - 1

    def consume_segment(acc: Column, segment: Column) -> Column:
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        remaining = acc["left"]
        segment_area = rate + slope / 2
        # Solve rate * x + slope * x^2 / 2 = remaining, using the form that also holds for a slope of 0.
        root = (
            2
            * remaining
            / (
                rate
                + F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0)))
            )
        )
        fraction = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= segment_area, 1.0)
            .otherwise(root)
        )
        return F.struct(
            (acc["passed"] + fraction).alias("passed"),
            (remaining - segment_area).alias("left"),
        )

    initial_state = F.struct(
        F.lit(0.0).alias("passed"), (demand * n_segments).alias("left")
    )
    return F.aggregate(
        F.sequence(F.lit(0), n_segments - 1),
        initial_state,
        consume_segment,
        lambda acc: acc["passed"] / n_segments,
    )
