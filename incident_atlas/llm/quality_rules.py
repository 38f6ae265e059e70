"""Quality rules with adaptive thresholds per language and source.

An outlier in one source, such as many symbols or long words, can be normal in another. Each signal is therefore
summarised in a quantile sketch per cohort (language and source), and a document fails when it lies far outside its
cohort's interquartile range (IQR). Unlike a percentile cutoff, IQR bounds drop nothing from a clean cohort.

The sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019). Its quantiles have at most 1%
relative error, it is independent of row order, and sketches merge by adding counts: across tasks, across batches, and
from source level up to language level. Only built-in SQL functions are used, and texts are scanned once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_atlas.functions.sql import exprs, literal
from incident_atlas.llm.rows import ROW_KEY, select_kept_documents
from incident_atlas.llm.skew import salted_join
from incident_atlas.llm.texts import TEXT, WORD_PATTERN
from incident_atlas.sources.scratch import ScratchTables, materialize_to_parquet

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 5
_WINDOW_WORDS_SQL = ", ".join(
    f"get(words, at + {offset})" for offset in range(WINDOW_WORDS)
)
# Rejects texts that are too short to evaluate or too repetitive for any source.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**30)


@dataclass(frozen=True)
class Signal:
    """A non-negative quality metric, defined as a SQL expression over the columns of ``compute_text_stats``.

    ``min_spread`` is a floor on the IQR, needed for example when most documents in a cohort contain no symbols.
    Low values count as outliers only if the signal is ``two_sided``.
    """

    name: str
    value: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.6, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.03),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.06),
)


def judge_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    *,
    reach: float = 3.0,
    min_group: int = 50,
) -> DataFrame:
    """Evaluate the rules per row, returning ``doc_id``, ``COUNT_COLUMNS``, ``base_failed, failed_rules, kept, row_key``.

    A signal fails when it lies more than ``reach`` IQRs beyond the quartiles for the document's ``lang`` and
    ``source``. A cohort with fewer than ``min_group`` non-blank documents falls back to the language-level sketch, then
    to the corpus-level one. A null language or source is treated as a regular value. Null, empty or blank texts have
    zero counts and fail the base rule. Duplicate rows are each counted and get the same result, regardless of id.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    stats_df = materialize_to_parquet(compute_text_stats(docs))
    with ScratchTables(docs.sparkSession) as scratch:
        bounds_df = materialize_to_parquet(
            compute_outlier_bounds(
                scratch.store(build_quantile_sketches(stats_df, signals)),
                signals,
                reach,
                min_group,
            )
        )

    failures_sql = ", ".join(
        f"if(({signal.value}) NOT BETWEEN low_{i} AND high_{i}, {literal(signal.name)}, NULL)"
        for i, signal in enumerate(signals)
    )
    return (
        salted_join(stats_df, bounds_df, "cohort", spread_by="row_key")
        .selectExpr(
            "*",
            f"{BASE_FAILURE_CONDITION} AS base_failed",
            f"array_compact(array({failures_sql})) AS failed_rules",
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "failed_rules", "kept", "row_key"
        )
    )


def filter_by_quality_rules(
    docs: DataFrame, signals: Sequence[Signal] = SIGNALS, **options
) -> DataFrame:
    """Keep the rows that pass ``judge_quality``, preserving all columns."""
    return select_kept_documents(judge_quality(docs, signals, **options), docs)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute statistics over each full text, along with its ``cohort`` (language and source).

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``#*$%&|<>``, and ``n_capitals`` uppercase
    letters. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 5-gram, including its first occurrence.
    """
    tokenized_df = docs.selectExpr(
        "doc_id",
        f"{ROW_KEY} AS row_key",
        "struct(string(lang) AS lang, string(source) AS source) AS cohort",
        f"{TEXT} AS text",
        f"regexp_extract_all({TEXT}, {WORD_PATTERN}, 0) AS words",
        f"filter(split({TEXT}, chr(10)), line -> line RLIKE {WORD_PATTERN}) AS lines",
    ).withColumn("hashed", F.expr(_hashed_windows_sql()))
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]', ''))",
        "n_capitals": r"length(text) - length(regexp_replace(text, r'\p{Lu}', ''))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql(),
    }
    return tokenized_df.selectExpr(
        "doc_id",
        "row_key",
        "cohort",
        *(f"bigint({sql}) {name}" for name, sql in count_exprs.items()),
    )


def build_quantile_sketches(
    stats_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches as ``cohort, signal, bucket, n`` rows. Union two results to merge their sketches.

    The bucket is null when the signal is null, e.g. for a text without words.
    """
    stack_args = ", ".join(
        f"{literal(signal.name)}, double({signal.value})" for signal in signals
    )
    bucket_sql = f"if(value <= 0, {_ZERO_BUCKET}, ceil(log({literal(_BUCKET_GROWTH_FACTOR)}, value))) AS bucket"
    return (
        stats_df.selectExpr(
            "cohort", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
        )
        .groupBy("cohort", "signal", F.expr(bucket_sql))
        .agg(F.expr("count(*) AS n"))
    )


def compute_quartiles(sketches_df: DataFrame, scope: str) -> DataFrame:
    """Merge sketches by the SQL expression ``scope`` and return quartiles as ``scope, signal, n, lower, upper``.

    Each window partition holds one merged sketch, so its size is bounded by the value range, not the row count.
    """
    merged_df = (
        sketches_df.filter("bucket IS NOT NULL")
        .groupBy(F.expr(f"{scope} AS scope"), "signal", "bucket")
        .agg(F.expr("sum(n) AS n"))
    )
    sketch_window = Window.partitionBy("scope", "signal")
    ranked_df = merged_df.withColumns(
        {
            "rank": F.sum("n").over(sketch_window.orderBy("bucket")),
            "total": F.sum("n").over(sketch_window),
        }
    )
    bucket_value_sql = f"2 * pow({literal(_BUCKET_GROWTH_FACTOR)}, bucket) / {literal(_BUCKET_GROWTH_FACTOR + 1)}"
    return ranked_df.groupBy("scope", "signal").agg(
        *exprs(
            "sum(n) AS n",
            f"min({bucket_value_sql}) FILTER (WHERE 4 * rank >= total) AS lower",
            f"min({bucket_value_sql}) FILTER (WHERE 4 * rank >= 3 * total) AS upper",
        )
    )


def compute_outlier_bounds(
    sketches_df: DataFrame, signals: Sequence[Signal], reach: float, min_group: int
) -> DataFrame:
    """Return each ``cohort`` with its ``size`` and the bounds ``low_<i>`` and ``high_<i>`` for each signal."""
    cohorts_df = sketches_df.groupBy("cohort", "signal").agg(F.expr("sum(n) AS size"))
    scopes = {
        "own": ("cohort", min_group),
        "language": ("struct(cohort.lang)", min_group),
        "corpus": ("true", 0),
    }
    for name, (scope, min_count) in scopes.items():
        quartiles_df = compute_quartiles(sketches_df, scope).filter(f"n >= {min_count}")
        quartiles_df = quartiles_df.selectExpr(
            "scope", "signal", f"struct(lower, upper) AS {name}"
        )
        cohorts_df = (
            cohorts_df.withColumn("scope", F.expr(scope))
            .join(quartiles_df, ["scope", "signal"], "left")
            .drop("scope")
        )
    resolved_df = cohorts_df.selectExpr(
        "cohort", "signal", "size", f"coalesce({', '.join(scopes)}) AS q"
    )

    agg_exprs = ["max(size) AS size"]
    for i, signal in enumerate(signals):
        margin = f"{literal(float(reach))} * greatest(q.upper - q.lower, {literal(float(signal.min_spread))})"
        signal_filter = f"FILTER (WHERE signal = {literal(signal.name)})"
        low = f"q.lower - {margin}" if signal.two_sided else "0D"
        agg_exprs += [
            f"min({low}) {signal_filter} AS low_{i}",
            f"max(q.upper + {margin}) {signal_filter} AS high_{i}",
        ]
    return resolved_df.groupBy("cohort").agg(*exprs(*agg_exprs))


def _hashed_windows_sql() -> str:
    """Build SQL that packs the n-grams of ``words`` into sorted longs: hash in the high 32 bits, offset in the low."""
    starts = f"slice(sequence(0, size(words)), 1, greatest(0, size(words) - {WINDOW_WORDS - 1}))"
    return f"sort_array(transform({starts}, at -> shiftleft(xxhash64({_WINDOW_WORDS_SQL}), 32) | at))"


def _repeated_words_sql() -> str:
    """Build SQL that counts words covered by duplicate n-grams, comparing text only for n-grams that share a hash."""
    same_hash = "shiftright(h ^ get(hashed, i - 1), 32) = 0 OR shiftright(h ^ get(hashed, i + 1), 32) = 0"
    candidates = (
        f"transform(filter(hashed, (h, i) -> {same_hash}), h -> int(h & {2**32 - 1}))"
    )
    ngrams = f"sort_array(transform({candidates}, at -> struct(concat_ws(' ', {_WINDOW_WORDS_SQL}) AS content, at AS start)))"
    is_duplicate = "w.content = get(spelled, i - 1).content OR w.content = get(spelled, i + 1).content"
    starts = _let_binding_sql(
        ngrams,
        "spelled",
        f"sort_array(filter(spelled, (w, i) -> {is_duplicate}).start)",
    )
    increments = f"transform(starts, (start, i) -> least({WINDOW_WORDS}, start - get(starts, i - 1)))"
    return _let_binding_sql(
        starts, "starts", f"aggregate({increments}, 0, (total, step) -> total + step)"
    )


def _let_binding_sql(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so it is evaluated once however often a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"
