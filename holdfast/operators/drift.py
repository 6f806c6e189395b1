"""Two-sample drift metrics that compare many samples against one reference.

The metrics are exact and operate on histograms produced by ``reshape.value_counts``. ``series``
lists the key columns shared by both sides, such as the feature name; ``group`` lists the columns
that identify each current sample, such as the load date. Each result has one row per series and
group on the current side, with the non-null counts ``n_reference`` and ``n_current``.

The reference is never replicated per sample. Each formula is rearranged to use only the values
present in the sample, so the cost is proportional to the combined size of the histograms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.columns import FeatureSet
from holdfast.functions.distributions import chi_square_sf, kolmogorov_sf
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordered import running_maximum, running_totals
from holdfast.operators.reshape import union_by_name
from holdfast.session import materialize

SIGNIFICANCE = 0.05
MIN_P_VALUE = 1e-9
DISTANCE_THRESHOLD = 0.1
MIN_SCALE = 0.001
# Minimum fraction of drifted columns for a dataset to be flagged as drifted.
DATASET_DRIFT_SHARE = 0.5

BY_COLUMN = ("column_name",)

_POSITION_COLUMNS = ("num_value", "cur", "ref_before", "ref_through", "ref_total")


def ks_test(
    reference: DataFrame,
    current: DataFrame,
    group: Sequence[str] = (),
    series: Sequence[str] = BY_COLUMN,
) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on ``num_value``.

    The result includes ``statistic``, ``p_value`` and ``drifted``.
    """
    keys = [*group, *series]
    merged = running_totals(_merged(reference, current), series, ["num_value"], ["ref"])
    gaps = _max_cdf_gaps(
        _with_cdf_positions(
            materialize(merged.select(*keys, *_POSITION_COLUMNS)), keys
        ),
        keys,
    )
    n = col("n_reference").cast("double")
    m = col("n_current")
    scaled = col("statistic") * sqrt(try_divide(n * m, n + m))
    return _with_verdict(gaps.withColumn("_x", scaled), kolmogorov_sf(col("_x"))).drop(
        "_x"
    )


def wasserstein_distance(
    reference: DataFrame,
    current: DataFrame,
    group: Sequence[str] = (),
    series: Sequence[str] = BY_COLUMN,
) -> DataFrame:
    """Compute the exact Wasserstein-1 distance on ``num_value``.

    The result includes ``distance``, ``drift_score`` and ``drifted``. The score is the distance
    normalized by the reference standard deviation.
    """
    keys = [*group, *series]
    centred = _centre_on_reference(_merged(reference, current), series)
    totals = running_totals(centred, series, ["num_value"], ["ref", "mass"])
    merged = materialize(totals.select(*keys, *_POSITION_COLUMNS, "x", "mass_before"))
    cdf_positions = materialize(_with_cdf_positions(merged, keys))

    # The distance is the area between the two quantile functions. A sample value x spans the
    # cumulative probabilities [a, b], and the reference quantile function crosses x at c in [a, b].
    # With H the integral of that function, x contributes x (2c - a - b) + H(a) + H(b) - 2 H(c).
    a = _cumulative_share("cur", "before")
    b = _cumulative_share("cur", "through")
    c = least(greatest(_cumulative_share("ref", "through"), a), b)
    sample_term = F.sum(col("x") * ((c - a) - (b - c))).alias("own_part")
    reference_steps = merged.filter(col("cur").isNull())
    integrals = _quantile_integrals(
        reference_steps, cdf_positions, [(a, 1), (b, 1), (c, -2)], group, series
    )
    variance = try_divide(F.sum(col("mass") * col("x")), F.sum("ref"))
    stddevs = centred.groupBy(*series).agg(sqrt(variance).alias("std"))

    area = F.abs(col("own_part") + col("integral"))
    distance = when(col("statistic") == 0, 0.0).otherwise(area)
    scores = (
        _max_cdf_gaps(cdf_positions, keys, sample_term)
        .join(integrals, keys, "left")
        .join(stddevs, list(series))
        .select(
            *keys,
            "n_reference",
            "n_current",
            distance.alias("distance"),
            (distance / greatest("std", lit(MIN_SCALE))).alias("drift_score"),
        )
    )
    return _with_distance_verdict(scores)


def chi_square_test(
    reference: DataFrame,
    current: DataFrame,
    group: Sequence[str] = (),
    series: Sequence[str] = BY_COLUMN,
) -> DataFrame:
    """Run Pearson's chi-square test on ``text_value``.

    The result includes ``statistic``, ``dof``, ``p_value`` and ``drifted``.
    """
    n = col("n_reference").cast("double")
    m = col("n_current").cast("double")
    ref, cur = col("ref"), col("cur")
    term = try_divide((ref * m - cur * n) ** 2, n * m * (ref + cur))
    both_non_empty = (n > 0) & (m > 0)
    test_results = _category_sums(reference, current, group, series, term).select(
        *group,
        *series,
        "n_reference",
        "n_current",
        when(both_non_empty, col("sum") + col("n_unmatched") * m / n).alias(
            "statistic"
        ),
        when(both_non_empty, col("n_known") + col("n_new") - 1).alias("dof"),
    )
    return with_chi_square_verdict(test_results, col("dof"))


def jensen_shannon_distance(
    reference: DataFrame,
    current: DataFrame,
    group: Sequence[str] = (),
    series: Sequence[str] = BY_COLUMN,
) -> DataFrame:
    """Compute the Jensen-Shannon distance on ``text_value`` as ``drift_score``.

    The result also includes ``drifted`` and ``n_new``, the number of unseen categories.
    """
    p = try_divide("ref", "n_reference")
    q = try_divide("cur", "n_current")
    term = sum(when(s > 0, s * log(2 * s / (p + q))).otherwise(0) for s in (p, q))
    unmatched_term = math.log(2) * try_divide("n_unmatched", "n_reference")
    score = sqrt(greatest((col("sum") + unmatched_term) / 2, lit(0.0)))
    both_non_empty = (col("n_reference") > 0) & (col("n_current") > 0)
    scores = _category_sums(reference, current, group, series, term).select(
        *group,
        *series,
        "n_reference",
        "n_current",
        "n_new",
        when(both_non_empty, score).alias("drift_score"),
    )
    return _with_distance_verdict(scores)


def significance_tests(
    reference: DataFrame,
    current: DataFrame,
    features: FeatureSet,
    group: Sequence[str] = (),
    series: Sequence[str] = BY_COLUMN,
) -> DataFrame:
    """Run :func:`ks_test` on numeric features and :func:`chi_square_test` on text features."""
    numeric = ks_test(
        *filter_histograms(features.numeric, reference, current), group, series
    )
    text = chi_square_test(
        *filter_histograms(features.text, reference, current), group, series
    )
    return numeric.unionByName(text.drop("dof"))


def distances(
    reference: DataFrame,
    current: DataFrame,
    features: FeatureSet,
    group: Sequence[str] = (),
) -> DataFrame:
    """Compute drift scores: Wasserstein for numeric features, Jensen-Shannon for text features."""
    numeric = wasserstein_distance(
        *filter_histograms(features.numeric, reference, current), group
    )
    text = jensen_shannon_distance(
        *filter_histograms(features.text, reference, current), group
    )
    return numeric.drop("distance").unionByName(text.drop("n_new"))


def filter_histograms(
    columns: Sequence[str], *histograms: DataFrame
) -> list[DataFrame]:
    """Filter each histogram to the rows whose ``column_name`` is in ``columns``."""
    return [
        counts.filter(col("column_name").isin(list(columns))) for counts in histograms
    ]


def drifted_columns() -> Column:
    """Aggregate drifted column names into a sorted array, bounded in size by the column count."""
    return sort_array(collect_list(when(col("drifted"), col("column_name"))))


def with_chi_square_verdict(test_results: DataFrame, dof: Column) -> DataFrame:
    """Add the ``p_value`` and ``drifted`` flag for a chi-square ``statistic``."""
    return _with_verdict(test_results, chi_square_sf(col("statistic"), dof))


def _merged(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union the two numeric histograms, with their counts in ``ref`` and ``cur``.

    ``cur`` is null on reference rows. Null sample values are kept with a count of 0, so an
    all-null sample still produces a result row.
    """
    is_not_null = col("num_value").isNotNull()
    histograms = [
        reference.filter(is_not_null).withColumn("ref", col("n")),
        current.withColumns(
            {"ref": lit(0), "cur": when(is_not_null, col("n")).otherwise(0)}
        ),
    ]
    return union_by_name(histograms).drop("n", "text_value")


def _centre_on_reference(merged: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add ``x`` (value minus reference mean) and ``mass`` (``x`` times the reference count).

    Centring keeps the sums small, which preserves floating-point precision.
    """
    mean = try_divide(F.sum(col("ref") * col("num_value")), F.sum("ref"))
    means = merged.groupBy(*series).agg(mean.alias("mean"))
    x = col("num_value") - col("mean")
    mass = coalesce(col("ref") * x, lit(0.0))
    return (
        lookup_join(merged, means, series)
        .withColumns({"x": x, "mass": mass})
        .drop("mean")
    )


def _with_cdf_positions(merged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sample rows with cumulative counts for both the reference and the sample."""
    return running_totals(
        merged.filter(col("cur").isNotNull()), keys, ["num_value"], ["cur"]
    )


def _cumulative_share(side: str, bound: str) -> Column:
    return try_divide(f"{side}_{bound}", f"{side}_total")


def _max_cdf_gaps(
    cdf_positions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the maximum absolute difference between the reference CDF and each sample CDF.

    A sample CDF is a step function, so the maximum occurs at or just before a sample value.
    """
    gaps = [
        F.abs(_cumulative_share("ref", bound) - _cumulative_share("cur", bound))
        for bound in ("before", "through")
    ]
    return cdf_positions.groupBy(*keys).agg(
        F.max("ref_total").alias("n_reference"),
        F.max("cur_total").alias("n_current"),
        F.max(greatest(*gaps)).alias("statistic"),
        *extra_aggs,
    )


def _quantile_integrals(
    reference: DataFrame,
    cdf_positions: DataFrame,
    terms: Sequence[tuple[Column, int]],
    group: Sequence[str],
    series: Sequence[str],
) -> DataFrame:
    """Compute each sample's ``integral``: factor * H(share), summed over its values and ``terms``.

    H is the integral of the reference quantile function. Most terms cancel between consecutive
    values; the rest are matched to their step of the quantile function with an as-of join.
    """
    keys = [*group, *series]
    query_points = (
        cdf_positions.filter((col("cur") > 0) & (col("ref_total") > 0))
        .select(
            *keys,
            inline(array(*[struct(share, lit(factor)) for share, factor in terms])),
        )
        .toDF(*keys, "share", "factor")
        .groupBy(*keys, "share")
        .agg(F.sum("factor").alias("factor"))
        .filter(col("factor") != 0)
    )
    start = _cumulative_share("ref", "before")
    integral_at_start = col("mass_before") / col("ref_total")
    step = struct(start.alias("start"), "x", integral_at_start.alias("so_far"))
    steps = reference.select(*series, start.alias("share"), step.alias("step"))

    h = col("step.so_far") + (col("share") - col("step.start")) * col("step.x")
    return (
        running_maximum(union_by_name([steps, query_points]), series, ["share"], "step")
        .filter(col("factor").isNotNull())
        .groupBy(*keys)
        .agg(F.sum(col("factor") * h).alias("integral"))
    )


def _category_sums(
    reference: DataFrame,
    current: DataFrame,
    group: Sequence[str],
    series: Sequence[str],
    term: Column,
) -> DataFrame:
    """Sum ``term``, an expression of ``ref`` and ``cur``, over the categories in each sample.

    Alongside ``sum``, ``n_unmatched`` counts the reference rows in categories absent from the
    sample, ``n_known`` the reference categories, and ``n_new`` the categories only in the sample.
    """
    keys = [*group, *series]
    is_not_null = col("text_value").isNotNull()
    ref_counts = reference.filter(is_not_null).select(
        *series, "text_value", col("n").alias("ref")
    )
    count = when(is_not_null, col("n")).otherwise(0)
    cur_counts = current.select(*keys, "text_value", count.alias("cur"))
    ref_totals = ref_counts.groupBy(*series).agg(
        F.sum("ref").alias("n_reference"), F.count("*").alias("n_known")
    )
    sizes = (
        cur_counts.groupBy(*keys)
        .agg(F.sum("cur").alias("n_current"))
        .join(ref_totals, [*series], "left")
    )
    return (
        lookup_join(
            cur_counts.join(ref_counts, [*series, "text_value"], "left"), sizes, keys
        )
        .fillna(0, ["ref", "n_reference", "n_known"])
        .groupBy(*keys, "n_reference", "n_current", "n_known")
        .agg(
            F.sum(term).alias("sum"),
            count_if(is_not_null & (col("ref") == 0)).alias("n_new"),
            (col("n_reference") - F.sum("ref")).alias("n_unmatched"),
        )
    )


def _with_verdict(test_results: DataFrame, tail_probability: Column) -> DataFrame:
    p_value = col("p_value")
    return test_results.withColumn("p_value", tail_probability).withColumns(
        {
            "p_value": when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
            "drifted": coalesce(p_value < SIGNIFICANCE, lit(False)),
        }
    )


def _with_distance_verdict(scores: DataFrame) -> DataFrame:
    drifted = coalesce(col("drift_score") >= DISTANCE_THRESHOLD, lit(False))
    return scores.withColumn("drifted", drifted)
