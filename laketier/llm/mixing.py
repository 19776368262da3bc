"""Resample sources to target weights with entropy balancing, using only Spark SQL functions.

Based on Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among the per-document
sampling rates that meet each source's token target without exceeding ``max_copies``, those closest
in relative entropy to a uniform rate of 1 are ``min(max_copies, exp(tilt * size))``. Each source's
tilt minimizes a convex dual whose gradient is the source's token residual. Long documents are
affected most: they are the first to be upsampled and the first to be dropped.

Input rows require ``doc_id``, ``source`` and ``size``. A null source is treated as its own group.
Only aggregates by source and size are shuffled, so no task holds an entire source or all sources.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from laketier.llm.frames import stored, unpack_rows
from laketier.llm.words import WORD_PATTERN
from laketier.operators.skew import lookup_join
from laketier.operators.timeline import Timeline
from laketier.sources.scratch import materialize

# Relative convergence tolerance for Newton's method. Rounding absorbs the remaining error.
TOLERANCE = 1e-4
# Enough iterations to reach the tolerance even with bisection alone.
MAX_STEPS = 80
# Rates are rounded per cell: documents are binned into log-scale size classes, then hashed to cells.
_CLASSES_PER_DOUBLING = 4
_CELLS_PER_CLASS = 64


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning zero for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def build_size_histogram(docs: DataFrame) -> DataFrame:
    """Return the document count ``n`` per source, size and cell, used to plan a mix."""
    counts = (
        _assign_cells(docs).groupBy("source", "size", "cell").agg(count("*").alias("n"))
    )
    return materialize(counts)


def assign_cyclic_weights(histogram: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle``, round-robin in code point order, null last."""
    sources = _build_source_timeline(
        histogram.select("source").distinct(), "is_null", "source"
    )
    weight = lit(list(map(float, cycle)))[col("place") % len(cycle)]
    return (
        sources.sum_before("place", lit(1))
        .rows()
        .select("source", weight.alias("weight"))
    )


def compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute each source's ``source_size`` and token ``target``.

    ``budget`` times the total token count is allocated by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources.
    Multiple weights for a source are summed. A source without a positive weight gets a zero target.
    """
    sizes = histogram.groupBy("source").agg(
        F.sum(expr("size * n")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup_join(sizes, weights, ["source"], nulls_match=True)
    weight = greatest("weight", lit(0.0))
    limit = when(weight > 0, col("source_size") * float(max_copies)).otherwise(0.0)
    bounds = {"weight": weight, "limit": limit, "brim": try_divide(limit, weight)}
    sources = materialize(sources.withColumns(bounds))
    total_tokens, total_weight = map(
        lit, sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    # Water-filling: sources reach their caps in this order. Assuming the wrong number of capped
    # sources underestimates the level (tokens per unit weight), so the maximum level is correct.
    cumulative = _build_source_timeline(sources, "brim", "source")
    cumulative = (
        cumulative.sum_before("full", "limit")
        .sum_before("full_weight", "weight")
        .rows()
    )
    uncapped_weight = greatest(total_weight - col("full_weight"), "weight")
    levels = try_divide(total_tokens * budget - col("full"), uncapped_weight)
    level = cumulative.agg(F.max(when(weight > 0, levels))).first()[0] or 0.0
    return sources.select(
        "source", "source_size", least("limit", weight * level).alias("target")
    )


def plan_copies(
    docs: DataFrame, histogram: DataFrame, targets: DataFrame, max_copies: int = 2
) -> DataFrame:
    """Add ``source_size``, ``target``, the sampling ``rate``, and ``copies`` (the rounded rate).

    Each source's token count is within half a rounding cell of its target, and usually within half
    of its shortest document. Results depend only on ids and sizes, so they are deterministic across
    reruns and duplicate rows. Null or negative sizes are treated as zero and get no copies.
    """
    cells = _round_cells(histogram, targets, max_copies)
    joined = lookup_join(
        _assign_cells(docs), cells, ["source", "cell"], nulls_match=True
    )
    rate = _sampling_rate(max_copies)
    copies = when(col("rounds_up"), ceil(rate)).otherwise(floor(rate)).cast("int")
    totals = {name: col(name) for name in ("source_size", "target")}
    return unpack_rows(joined, {**totals, "rate": rate, "copies": copies})


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy_no``."""
    copy_numbers = explode(sequence(lit(1), "copies"))
    return plan.where("copies > 0").withColumn("copy_no", copy_numbers)


def _build_source_timeline(sources: DataFrame, *order_by: str) -> Timeline:
    """Build a single timeline over all sources, split across tasks when there are many."""
    keyed = sources.withColumns({"all": lit(0), "is_null": isnull("source")})
    return Timeline.of(keyed, ["all"], order_by)


def _assign_cells(docs: DataFrame) -> DataFrame:
    size = greatest(col("size").cast("long"), lit(0))
    size_class = floor(log2(size + 1) * _CLASSES_PER_DOUBLING)
    cell = size_class * _CELLS_PER_CLASS + pmod(
        xxhash64("doc_id"), lit(_CELLS_PER_CLASS)
    )
    return docs.select(
        "source", size.alias("size"), cell.alias("cell"), struct("*").alias("row")
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual problem for all sources at once, with one histogram aggregation per iteration.

    Newton steps use the log token count, which is nearly linear in the tilt. The cap on copies
    makes the gradient non-smooth, so a step outside the current bracket falls back to bisection.
    """
    sizes = histogram.groupBy("source", "size").agg(
        F.sum(expr("size * n")).alias("tokens")
    )
    sizes = materialize(sizes)
    max_tilt = log(max_copies) + 1
    is_capped = col("target") >= col("source_size") * max_copies
    initial_state = {
        "next": when(is_capped, max_tilt).otherwise(0.0),
        "low": least(F.log(try_divide("target", "source_size")), lit(0.0)) - 1,
        "high": lit(max_tilt),
    }
    state = materialize(
        targets.select("source", "source_size", "target").withColumns(initial_state)
    )
    state_cols = ["source", "source_size", "target", "low", "high", "tilt"]

    rate = _sampling_rate(max_copies)
    expected_tokens = F.sum(col("tokens") * rate).alias("given")
    slope = F.sum(when(rate < max_copies, col("tokens") * rate * col("size"))).alias(
        "slope"
    )
    newton_tilt = expr(
        "tilt - try_divide(given * ln(try_divide(given, target)), slope)"
    )
    has_converged = is_capped | (
        F.abs(expr("given - target")) <= col("target") * TOLERANCE
    )
    bracket = {
        "low": expr("IF(given < target, tilt, low)"),
        "high": expr("IF(given > target, tilt, high)"),
        "is_solved": has_converged,
    }
    next_tilt = (
        when(col("is_solved"), col("tilt"))
        .when((newton_tilt > col("low")) & (newton_tilt < col("high")), newton_tilt)
        .otherwise(expr("(low + high) / 2"))
    )
    for _ in range(MAX_STEPS):
        state = state.withColumn("tilt", col("next")).select(*state_cols)
        joined = lookup_join(sizes, state, ["source"], "inner", nulls_match=True)
        state = (
            joined.groupBy(*state_cols).agg(expected_tokens, slope).withColumns(bracket)
        )
        state = materialize(state.withColumn("next", next_tilt))
        if state.where("NOT is_solved").isEmpty():
            return state.select("source", "source_size", "target", "tilt", "given")
    raise ArithmeticError(f"entropy balancing did not converge in {MAX_STEPS} steps")


@stored
def _round_cells(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Return each cell's ``rounds_up`` flag with its source's size, target and tilt.

    Cells are rounded in descending order of document size, carrying the token rounding error into
    the next cell. A source has at most a few thousand cells, regardless of its size.
    """
    tilts = _solve_tilts(histogram, targets, max_copies)
    rate = _sampling_rate(max_copies)
    tokens = expr("size * n")
    cells = lookup_join(histogram, tilts, ["source"], "inner", nulls_match=True)
    # Cast to decimal so the sum does not depend on row order.
    fractional_tokens = (tokens * (rate - floor(rate))).cast("decimal(24, 4)")
    cells = cells.groupBy(*tilts.columns, "cell").agg(
        F.sum(fractional_tokens).cast("double").alias("owed"),
        F.sum(tokens * (ceil(rate) - floor(rate))).alias("extra"),
    )
    sorted_cells = sort_array(collect_list(struct("cell", "owed", "extra")), asc=False)
    sources = cells.groupBy(*tilts.columns).agg(sorted_cells.alias("cells"))

    def round_cell(acc: Column, cell: Column) -> Column:
        residual = acc["owed"] + cell["owed"]
        rounded_up = array_append(acc["raised"], cell["cell"])
        acc_if_up = struct(
            (residual - cell["extra"]).alias("owed"), rounded_up.alias("raised")
        )
        return when(2 * residual >= cell["extra"], acc_if_up).otherwise(
            acc.withField("owed", residual)
        )

    initial_acc = expr(
        "struct(target - given AS owed, CAST(array() AS array<long>) AS raised)"
    )
    sources = sources.withColumn(
        "raised", aggregate("cells", initial_acc, round_cell)["raised"]
    )
    flags_sql = "transform(cells, c -> struct(c.cell, array_contains(raised, c.cell) AS rounds_up))"
    return sources.selectExpr(
        "source", "source_size", "target", "tilt", f"inline({flags_sql})"
    )
