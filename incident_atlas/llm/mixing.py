"""Mix sources according to target weights, meeting each word budget exactly.

Documents are range-sorted within each source by a hash-based random key. A distributed prefix sum of their sizes
then locates the cutoff for the source's budget. If the budget exceeds the source's size, the source is first repeated
for full epochs. Processing stays distributed, even for a very large source or a very large number of sources.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_atlas.functions.draws import DEFAULT_SEED
from incident_atlas.functions.sql import array_literal, exprs, literal
from incident_atlas.llm.rows import ROW_KEY, join_documents
from incident_atlas.llm.skew import salted_join, partition_by_range, with_prefix_sum
from incident_atlas.llm.texts import TEXT, WORD_PATTERN, truncate_words
from incident_atlas.operators.frames import create_small_dataframe
from incident_atlas.operators.joins import lookup
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]
_CUTOFF_BYTES = 96


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a sampling plan with ``doc_id, source, size, source_size, target, taken, row_key`` for each row.

    ``weights`` maps sources to weights; unlisted sources get zero weight. A sequence is instead cycled over the
    sources in code point order, nulls last. A budget of ``scale`` times the corpus size is allocated by weight. Each
    ``target`` is capped at ``max_epochs`` times its source's size; the excess goes to sources with spare capacity.

    Sizes are in words. ``taken`` includes repeats and sums to each source's rounded target. At most one document per
    source is truncated. Null is a separate source, null or blank text has size 0, and duplicate rows each count.
    Ids may be null, texts are counted in full, and other columns only break ties. The result depends on
    the rows and the seed, not on row order. Empty input returns no rows.
    """
    plan = _build_mix_plan(docs, weights, scale, max_epochs, seed)
    return plan.selectExpr(
        "doc_id",
        "origin.name AS source",
        "size",
        "source_size",
        "target",
        "taken",
        "row_key",
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    *,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample documents according to ``plan_mix``, returning one row per sampled copy with the columns of ``docs``.

    Repeats keep their ``doc_id``. The one copy per source that would exceed the budget is truncated at a word boundary,
    and its ``n_chars`` is updated if that column exists. Documents without words are never sampled.

    The plan is reduced to one row per source: its full epoch count and the cutoff ``draw`` of its partial epoch. If
    that table is small enough to broadcast, only texts whose ``draw`` equals the cutoff are shuffled.
    """
    plan = _build_mix_plan(docs, weights, scale, max_epochs, seed).filter("taken > 0")
    plan = materialize_to_parquet(
        plan.select("origin", "draw", "row_key", "size", "epochs", "taken")
    )
    cutoff_expr = "max(draw) FILTER (WHERE taken > epochs * size) AS last_draw"
    cutoffs = materialize_to_parquet(
        plan.groupBy("origin").agg(*exprs("min(epochs) AS epochs", cutoff_expr))
    )
    [cutoffs_bytes] = cutoffs.selectExpr(
        f"sum(coalesce(octet_length(origin.name), 0) + {_CUTOFF_BYTES}L)"
    ).first()
    join_cutoffs = partial(
        lookup,
        table=cutoffs,
        on=["origin"],
        table_bytes=cutoffs_bytes or 0,
        spread_by="draw",
        how="inner",
    )

    rows = join_cutoffs(
        docs.filter(f"{TEXT} RLIKE {WORD_PATTERN}").selectExpr(
            *_source_order_sql(seed), "struct(*) AS document"
        )
    )
    full_docs = rows.filter("NOT draw <=> last_draw").selectExpr(
        "document", "explode(array_repeat(0, int(epochs) + if(draw < last_draw, 1, 0)))"
    )
    cutoff_plan = (
        join_cutoffs(plan.drop("epochs"))
        .filter("draw = last_draw")
        .select("row_key", "size", "taken")
    )
    cutoff_docs = _apply_mix_plan(
        cutoff_plan, rows.filter("draw = last_draw").select("document.*")
    )
    return full_docs.select("document.*").union(cutoff_docs)


def _source_order_sql(seed: int) -> tuple[str, str]:
    """Return SQL expressions for a row's source key and its random sort key within that source."""
    source_key = "struct(source IS NULL AS unnamed, string(source) AS name) AS origin"
    return source_key, f"xxhash64({literal(seed)}, doc_id, {TEXT}) AS draw"


def _build_mix_plan(
    docs: DataFrame, weights: Weights, scale: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute the ``plan_mix`` columns, plus each row's position and the number of full ``epochs`` for its source."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in (*values, scale, max_epochs)
    ):
        raise ValueError(
            "weights must be given, and they, scale and max_epochs must be finite and not negative"
        )

    sort_keys = ["draw", "row_key", "number"]
    with ScratchTables(docs.sparkSession) as scratch:
        rows = scratch.store(
            docs.selectExpr(
                "doc_id",
                *_source_order_sql(seed),
                f"bigint(regexp_count({TEXT}, {WORD_PATTERN})) AS size",
                f"{ROW_KEY} AS row_key",
                "monotonically_increasing_id() AS number",
            )
        )
        partitioned = materialize_to_parquet(
            partition_by_range(rows, "origin", sort_keys)
        )
        sizes = scratch.store(
            rows.groupBy("origin").agg(
                *exprs("count(*) AS n_rows", "sum(size) AS source_size")
            )
        )
        weighted = scratch.store(_with_weights(sizes, weights, scratch))
        sources = materialize_to_parquet(_with_targets(weighted, scale, max_epochs))

    offsets = with_prefix_sum(partitioned, "origin", sort_keys, "size")
    partial_epoch_words = "least(size, greatest(0, budget % source_size - before))"
    return (
        salted_join(offsets, sources, "origin", size="n_rows", spread_by="number")
        .withColumn("epochs", F.expr("budget DIV greatest(source_size, 1)"))
        .withColumn(
            "taken", F.expr(f"if(size = 0, 0, epochs * size + {partial_epoch_words})")
        )
    )


def _apply_mix_plan(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Repeat each planned document to reach its ``taken`` word count, truncating the last copy if needed."""
    copies = join_documents(plan, docs).selectExpr(
        "document", "size", "explode(sequence(taken, 1, -size)) AS wanted"
    )
    text = F.expr(truncate_words("document.text", "wanted"))
    truncated = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return copies.select(
        F.when(F.expr("wanted < size"), truncated)
        .otherwise(F.col("document"))
        .alias("row")
    ).select("row.*")


def _with_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchTables
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weight_table = create_small_dataframe(
            sources.sparkSession, weight_rows, "name STRING, weight DOUBLE"
        )
        return (
            sources.join(weight_table, F.expr("origin.name <=> name"), "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )

    partitioned = scratch.store(
        partition_by_range(sources.withColumn("corpus", F.lit(0)), "corpus", ["origin"])
    )
    weight = f"{array_literal(map(float, weights))}[int(before % {len(weights)})]"
    return with_prefix_sum(partitioned, "corpus", ["origin"], "1L").selectExpr(
        *sources.columns, f"{weight} AS weight"
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by water-filling, redistributing the excess from capped sources to the rest by weight."""
    capacity = f"double(source_size) * {max_epochs}"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {literal(words_per_weight)} > {capacity}"
        remaining_budget, uncapped_weight = sources.selectExpr(
            f"sum(source_size) * {literal(float(scale))} - sum(if({is_capped}, {capacity}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = remaining_budget / uncapped_weight
    targets = sources.withColumn(
        "target", F.expr(f"least(weight * {literal(words_per_weight)}, {capacity})")
    )
    return targets.withColumn("budget", F.expr("bigint(round(target))"))
