"""ROC and precision-recall curves, and the areas under them, for any number of models at once.

Input rows contain the ``group_cols`` columns, a ``label`` of 0 or 1 and a finite ``score``. A *curve* has one
row per group and distinct score:

* ``new_tp``, ``new_fp``: the positive and negative counts at exactly that score;
* ``tp``, ``fp``: the cumulative counts at or above that score;
* ``positives``, ``negatives``: the totals for the group.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    first,
    get,
    lead,
    lit,
    percentile_approx,
    rand,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from signalsift.cluster import (
    checkpointed_for_now,
    checkpoint_with_shuffle_cleanup,
    core_count,
    get_shuffle_partitions,
)
from signalsift.functions.literals import typed_literal, quoted
from signalsift.functions.measures import cell_counts
from signalsift.operators.joins import lookup
from signalsift.operators.value_runs import cut_into_ranges, packed_runs, schema_with
from signalsift.schema import LABEL

CURVE_COLUMNS = ("score", "new_tp", "new_fp", "tp", "fp", "positives", "negatives")

# Several score ranges per task balance the load; the cap bounds the size of the quantile sketch.
RANGES_PER_TASK = 4
MAX_RANGES = 2**14
# Fraction of scores sampled to choose range boundaries. Affects load balancing only, never results.
RANGE_SAMPLE_FRACTION = 0.02
# Minimum number of sampled scores needed to conclude that a range has few ties.
MIN_SAMPLED_SCORES = 50

# Broadcast threshold for the bin edges of all groups, measured as JSON (about 50 MB of doubles).
MAX_BROADCAST_EDGE_BYTES = 128 << 20

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_TIES_FRAME = (Window.currentRow, Window.currentRow)


def score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str], classified: bool = False
) -> DataFrame:
    """Count ``new_tp`` and ``new_fp`` per group and score. Ties are aggregated before the shuffle.

    If ``classified`` is set, also return ``called_tp`` and ``called_fp``: the same counts where ``prediction`` is 1.
    """
    label = col(LABEL)
    grouped = scored_df.groupBy(*group_cols, "score")
    if not classified:
        return grouped.agg(
            count_if(label == 1).alias("new_tp"), count_if(label == 0).alias("new_fp")
        )
    # This way every consumer of the histogram needs the same four counts in the same order, so Spark reuses one scan.
    return grouped.agg(*reversed(cell_counts())).selectExpr(
        *map(quoted, group_cols),
        "score",
        "tp + fn AS new_tp",
        "fp + tn AS new_fp",
        "tp AS called_tp",
        "fp AS called_fp",
    )


def curve_from_histogram(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build the curve from a histogram known to have few scores per group, such as a binned one."""
    score_window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    cumulative_window = score_window.rowsBetween(*_CUMULATIVE_FRAME)
    group_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "tp": F.sum("new_tp").over(cumulative_window),
            "fp": F.sum("new_fp").over(cumulative_window),
            "positives": F.sum("new_tp").over(group_window),
            "negatives": F.sum("new_fp").over(group_window),
        }
    )


def _fit_score_ranges(
    scored_df: DataFrame, share: float = RANGE_SAMPLE_FRACTION
) -> Bucketizer:
    """Fit a bucketizer that splits scores into ranges of roughly equal row count, across all groups."""
    spark = scored_df.sparkSession
    num_ranges = min(
        RANGES_PER_TASK * max(get_shuffle_partitions(spark), core_count(spark)),
        MAX_RANGES,
    )
    sample_df = scored_df.select("score").sample(share, seed=0)
    edges = sample_df.approxQuantile(
        "score", [i / num_ranges for i in range(1, num_ranges)], 0.5 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, math.inf, *edges})
    return Bucketizer(
        splits=splits, inputCol="score", outputCol="score_range", handleInvalid="keep"
    )


def _fit_ranges_and_detect_ties(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> tuple[Bucketizer, Column]:
    """Return the score bucketizer and a predicate for the ranges where aggregating ties would halve a task's rows.

    A row-level sample estimates the size of each range, and a hash sample by partition, group and score estimates
    how many rows would remain after aggregation.
    """
    entry_hash = xxhash64(spark_partition_id(), *group_cols, "score")
    flagged_df = scored_df.select(
        "score",
        entry_hash.alias("entry"),
        (rand(seed=0) < RANGE_SAMPLE_FRACTION).alias("by_row"),
    )
    in_row_sample = col("by_row")
    in_hash_sample = col("entry") % round(1 / RANGE_SAMPLE_FRACTION) == 0
    distinct_count = count_distinct(when(in_hash_sample, col("entry")))
    is_tied = (2 * distinct_count < count_if(in_row_sample)) | (
        distinct_count < MIN_SAMPLED_SCORES
    )
    with checkpointed_for_now(
        flagged_df.filter(in_row_sample | in_hash_sample)
    ) as sample_df:
        bucketizer = _fit_score_ranges(sample_df.filter(in_row_sample), share=1.0)
        tie_flags = (
            bucketizer.transform(sample_df)
            .groupBy("score_range")
            .agg(is_tied)
            .collect()
        )
    tied_ranges = sorted(score_range for score_range, has_ties in tie_flags if has_ties)
    return bucketizer, (
        lit(True)
        if len(tied_ranges) == len(tie_flags)
        else col("score_range").isin(tied_ranges)
    )


def _counts_by_range(
    scored_df: DataFrame, group_cols: Sequence[str], classified: bool, stored: bool
) -> DataFrame:
    """Return ``score_histogram`` with a ``score_range`` column. With ``stored``, a score may still have several rows.

    Aggregating ties requires a task to hold all its distinct scores in memory. Checkpointed input is cheap to
    rescan, so with ``stored`` only the ranges that benefit are aggregated, including those with very frequent
    scores. All other rows are counted individually.
    """
    if not stored:
        return _fit_score_ranges(scored_df).transform(
            score_histogram(scored_df, group_cols, classified)
        )
    # Adding zero normalises -0.0 to 0.0, since both must fall in the same range.
    scored_df = scored_df.withColumn("score", col("score") + 0.0)
    bucketizer, is_tied = _fit_ranges_and_detect_ties(scored_df, group_cols)
    bucketed_df = bucketizer.transform(scored_df)
    aggregated_df = bucketizer.transform(
        score_histogram(bucketed_df.filter(is_tied), group_cols, classified)
    )
    indicators = {"new_tp": col(LABEL) == 1, "new_fp": col(LABEL) == 0}
    if classified:
        is_predicted_positive = col("prediction") == 1
        indicators |= {
            "called_tp": indicators["new_tp"] & is_predicted_positive,
            "called_fp": indicators["new_fp"] & is_predicted_positive,
        }
    unaggregated_df = bucketed_df.filter(~is_tied).withColumns(
        {name: flag.cast("long") for name, flag in indicators.items()}
    )
    return aggregated_df.unionByName(
        unaggregated_df.select(*group_cols, "score", *indicators, "score_range")
    )


def _repartition_by_score_range(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Repartition by score range and group, using the full shuffle partition count.

    Spark would otherwise coalesce partitions by their compressed size rather than by the memory a sort needs.
    """
    # With a double as the partition key, the window would trigger another shuffle.
    keyed_df = counts_df.withColumn("score_range", col("score_range").cast("int"))
    return keyed_df.repartition(
        get_shuffle_partitions(counts_df.sparkSession), "score_range", *group_cols
    )


def exact_curve(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    classified: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Compute the full curve for each group, regardless of group size.

    A running sum over a whole group would put the group in one task. Instead, each score range of a group
    is summed independently, starting from an extra offset row that holds the counts of all higher ranges.
    ``scored_df`` is scanned twice, so checkpoint it first if it is expensive to compute. For ``classified``, see
    ``score_histogram``. Set ``stored`` for checkpointed input: it is then scanned more often, but scores with
    few ties are shuffled only once, without being aggregated in memory first.
    """
    histogram_df = _counts_by_range(scored_df, group_cols, classified, stored)
    range_totals_df = histogram_df.groupBy(
        *group_cols, col("score_range").alias("score")
    ).agg(F.sum("new_tp").alias("new_tp"), F.sum("new_fp").alias("new_fp"))
    offsets_df = curve_from_histogram(range_totals_df, group_cols).select(
        *group_cols,
        col("score").alias("score_range"),
        (col("tp") - col("new_tp")).alias("new_tp"),
        (col("fp") - col("new_fp")).alias("new_fp"),
        "positives",
        "negatives",
    )
    with_offsets_df = histogram_df.unionByName(offsets_df, allowMissingColumns=True)
    score_window = Window.partitionBy("score_range", *group_cols).orderBy(
        desc_nulls_first("score")
    )
    cumulative_window = score_window.rowsBetween(*_CUMULATIVE_FRAME)
    window_exprs = {
        "tp": F.sum("new_tp").over(cumulative_window),
        "fp": F.sum("new_fp").over(cumulative_window),
        "positives": first("positives").over(cumulative_window),
        "negatives": first("negatives").over(cumulative_window),
    }
    prediction_count_cols = ("called_tp", "called_fp") if classified else ()
    if stored:
        # Deduplicate tied scores: sum their counts and keep only the last row.
        window_exprs |= {
            name: F.sum(name).over(score_window.rangeBetween(*_TIES_FRAME))
            for name in ("new_tp", "new_fp", *prediction_count_cols)
        }
        window_exprs["is_last"] = (
            ~lead("score").over(score_window).eqNullSafe(col("score"))
        )
        cumulative_df = (
            _repartition_by_score_range(with_offsets_df, group_cols)
            .withColumns(window_exprs)
            .filter("is_last")
        )
    else:
        cumulative_df = with_offsets_df.withColumns(window_exprs)
    return cumulative_df.filter(col("score").isNotNull()).select(
        *group_cols, *CURVE_COLUMNS, *prediction_count_cols
    )


def _sum_concordant_pairs(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each group to one row, adding the concordant pairs that span rows to ``pairs``."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("score"))
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    cross_row_pairs = col("new_fp") * (
        F.sum("new_tp").over(cumulative_window) - col("new_tp")
    ).cast("double")
    pair_counts_df = histogram_df.withColumn("pairs", col("pairs") + cross_row_pairs)
    return pair_counts_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("new_tp", "new_fp", "pairs"))
    )


def _count_concordant_pairs_with_ties(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute class counts and concordant ``pairs`` per group, counting ties as half. A score may have many rows.

    Tied pairs cancel out of ``lead`` (concordant minus discordant pairs), so the rows need no pre-aggregation.
    """
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("score"))
        .rangeBetween(*_CUMULATIVE_FRAME)
    )
    new_tp, new_fp = col("new_tp"), col("new_fp")
    tp, fp = (
        F.sum(count).over(cumulative_window).cast("double")
        for count in (new_tp, new_fp)
    )
    net_pairs_df = counts_df.withColumn("lead", new_fp * tp - new_tp * fp)
    totals_df = net_pairs_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("new_tp", "new_fp", "lead"))
    )
    return totals_df.withColumn(
        "pairs", (new_tp.cast("double") * new_fp + col("lead")) / 2
    )


def _roc_auc_from_ranges(
    range_totals_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute class counts and ROC AUC per group from the class counts and concordant ``pairs`` of its score ranges."""
    return _sum_concordant_pairs(
        range_totals_df.withColumnRenamed("score_range", "score"), group_cols
    ).select(
        *group_cols,
        col("new_tp").alias("positives"),
        col("new_fp").alias("negatives"),
        try_divide("pairs", col("new_tp").cast("double") * col("new_fp")).alias(
            "auc_roc"
        ),
    )


def exact_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Compute ``positives, negatives, auc_roc`` per group, more cheaply than building the full curve.

    AUC only requires counting concordant pairs, first within each score range and then across
    ranges, so each range is processed independently. ``scored_df`` is scanned twice. For ``stored``,
    see ``exact_curve``.
    """
    histogram_df = _counts_by_range(
        scored_df, group_cols, classified=False, stored=stored
    )
    if stored:
        range_totals_df = _count_concordant_pairs_with_ties(
            _repartition_by_score_range(histogram_df, group_cols),
            ["score_range", *group_cols],
        )
    else:
        half_tied_pairs = col("new_tp") / 2 * col("new_fp")
        range_totals_df = _sum_concordant_pairs(
            histogram_df.withColumn("pairs", half_tied_pairs),
            ["score_range", *group_cols],
        )
    return _roc_auc_from_ranges(range_totals_df, group_cols)


def packed_roc_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    models: Mapping[str, str] | None = None,
) -> DataFrame:
    """Eagerly compute the same result as ``exact_roc_auc``, much more cheaply for a few large groups.

    ``scored_df`` is scanned once. Scores are stored and shuffled in packed runs instead of one per row, and only the
    result stays on disk. ``models`` maps score columns, used in place of ``score``, to model names, which then
    populate the ``model_name`` grouping column.
    """

    def count_concordant_pairs(chunks: pa.Table) -> pa.Table:
        packed_scores = chunks["values"].to_pylist()
        packed_counts = chunks["counts"].to_pylist()
        _, score_ranks = np.unique(
            np.frombuffer(b"".join(packed_scores)), return_inverse=True
        )
        counts = np.frombuffer(b"".join(packed_counts), np.int32)
        is_positive = np.repeat(
            chunks[LABEL].to_pylist(), [len(buffer) // 8 for buffer in packed_scores]
        )
        new_tp, new_fp = (
            np.bincount(score_ranks, counts * mask)
            for mask in (is_positive, ~is_positive)
        )
        range_totals = {
            "score_range": chunks["value_range"][:1],
            "new_tp": [int(new_tp.sum())],
            "new_fp": [int(new_fp.sum())],
            "pairs": [(new_tp * (np.cumsum(new_fp) - new_fp / 2)).sum()],
        }
        return pa.table(
            {**{name: chunks[name][:1] for name in group_cols}, **range_totals}
        )

    labelled_df = scored_df.withColumn(LABEL, col(LABEL) == 1)
    if models is None:
        packed_df = packed_runs(labelled_df, [*group_cols, LABEL], ["score"])
    else:
        packed_df = packed_runs(
            labelled_df,
            [*(name for name in group_cols if name != "model_name"), LABEL],
            list(models),
        )
        packed_df = packed_df.withColumn(
            "model_name",
            get(typed_literal(list(models.values()), "array<string>"), "column_no"),
        )
    schema = schema_with(
        packed_df,
        group_cols,
        "score_range int, new_tp bigint, new_fp bigint, pairs double",
    )
    with checkpointed_for_now(packed_df) as runs_df:
        range_totals_df = (
            cut_into_ranges(runs_df, group_cols)
            .groupBy(*group_cols, "value_range")
            .applyInArrow(count_concordant_pairs, schema)
        )
        return checkpoint_with_shuffle_cleanup(
            _roc_auc_from_ranges(range_totals_df, group_cols)
        )


def _bin_scores(scored_df: DataFrame, max_edges: int) -> DataFrame:
    """Replace ``score`` with its bin index, found by binary search over the row's sorted ``edges``.

    Each edge gets its own bin, so a heavily tied score is never mixed with its neighbours.
    """
    edges = col("edges")
    score = col("score")
    edges_below = col("edges_below")
    scored_df = scored_df.withColumn("edges_below", lit(0))
    for power in reversed(range(max_edges.bit_length())):
        candidate = edges_below + 2**power
        scored_df = scored_df.withColumn(
            "edges_below",
            when(get(edges, candidate - 1) < score, candidate).otherwise(edges_below),
        )
    return scored_df.withColumn(
        "score", 2 * edges_below + get(edges, edges_below).eqNullSafe(score).cast("int")
    )


def binned_curve(
    scored_df: DataFrame, group_cols: Sequence[str], bins: int
) -> DataFrame:
    """Compute an approximate curve with about ``bins`` bins per group, where ``score`` is the bin index.

    Rows are scanned twice, but only sketches and bin counts are shuffled. The edges are quantiles of the
    positive-class scores, so every bin is a small step in recall even when positives are rare.
    Falls back to a salted join, which does shuffle the rows, if there are too many groups to broadcast the edges.
    """
    num_edges = math.ceil(bins / 2)
    probabilities = typed_literal(
        [(i + 0.5) / num_edges for i in range(num_edges)], "array<double>"
    )
    quantiles = percentile_approx("score", probabilities, 4 * bins)
    group_key = struct(*group_cols).alias("edge_group")
    positives_df = scored_df.filter(col(LABEL) == 1)
    edges_df = positives_df.groupBy(group_key).agg(
        array_distinct(quantiles).alias("edges")
    )
    keyed_df = scored_df.select("*", group_key)
    with_edges_df = lookup(
        keyed_df,
        edges_df,
        "edge_group",
        struct(*scored_df.columns),
        max_bytes=MAX_BROADCAST_EDGE_BYTES,
    )
    return curve_from_histogram(
        score_histogram(_bin_scores(with_edges_df, num_edges), group_cols), group_cols
    )


def curve_points(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall coordinates at each threshold. A rate is null if its class is absent."""
    return curve_df.select(
        *group_cols,
        col("score").alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "positives").alias("recall"),
        try_divide("fp", "negatives").alias("false_positive_rate"),
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
    )


def curve_areas(
    curve_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the class counts, three area metrics and any ``extra_aggs`` for each group's curve.

    * ``auc_roc`` counts a tied pair as half.
    * ``auc_pr`` interpolates linearly between precision-recall points, extending the first precision to zero recall.
    * ``average_precision`` uses step interpolation.

    The areas are null unless both classes are present.
    """
    tp = col("tp")
    fp = col("fp")
    new_tp = col("new_tp")
    new_fp = col("new_fp")
    precision = tp / (tp + fp)
    previous_precision = coalesce(
        try_divide(tp - new_tp, tp - new_tp + fp - new_fp), precision
    )
    positives = F.sum(new_tp)
    negatives = F.sum(new_fp)
    has_both_classes = (positives > 0) & (negatives > 0)
    return curve_df.groupBy(*group_cols).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        when(
            has_both_classes,
            F.sum(new_fp * (tp - new_tp / 2)) / (positives.cast("double") * negatives),
        ).alias("auc_roc"),
        when(
            has_both_classes,
            F.sum(new_tp * (precision + previous_precision) / 2) / positives,
        ).alias("auc_pr"),
        when(has_both_classes, F.sum(new_tp * precision) / positives).alias(
            "average_precision"
        ),
        *extra_aggs,
    )
