"""Classification metrics over four-class probability tables.

Inputs carry grouping columns (a model, a resample, ...), an integer label and
``pred_0``..``pred_3``. Every metric is an aggregate per group:

* accuracy, macro sensitivity and macro specificity come from one pass of
  per-class counts (a map-side combined aggregate, no row shuffle);
* the Hand-Till multiclass AUC and ROC curves need, for every distinct score,
  the count of rows below it. ``counts_below`` computes that exactly without a
  window over a whole class: the scores are cut into ranges of about equal row
  counts, range totals give the offsets, and the running sum runs only inside a range;
* ``approx_hand_till_auc`` keeps only a fixed-size histogram per class, so its
  memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votecast.session import materialize

CLASSES = [0, 1, 2, 3]
PRED = [f"pred_{k}" for k in CLASSES]
METRIC_NAMES = ["accuracy", "sensitivity", "specificity", "roc_auc"]


def predicted_class(preds: Sequence[str] = PRED) -> Column:
    """Index of the largest probability; ties go to the lowest class."""
    p = [F.col(c) for c in preds]
    expr = F.lit(len(p) - 1)
    for k in range(len(p) - 2, -1, -1):
        cond = F.lit(True)
        for j in range(k + 1, len(p)):
            cond = cond & (p[k] >= p[j])
        if k > 0:
            for j in range(k):
                cond = cond & (p[k] > p[j])
        expr = F.when(cond, F.lit(k)).otherwise(expr)
    return expr


def class_counts(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    """Per group: rows, and per class the label count, prediction count and hits."""
    d = df.withColumn("_pred", predicted_class())
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in CLASSES:
        aggs += [F.count(F.when(F.col(label) == k, 1)).alias(f"nl_{k}"),
                 F.count(F.when(F.col("_pred") == k, 1)).alias(f"np_{k}"),
                 F.count(F.when((F.col(label) == k) & (F.col("_pred") == k), 1)).alias(f"tp_{k}")]
    return d.groupBy(*groups).agg(*aggs)


def _mean_of(values: list[Column], present: list[Column]) -> Column:
    total = sum((F.when(p, v).otherwise(F.lit(0.0)) for v, p in zip(values, present)), F.lit(0.0))
    count = sum((F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in present), F.lit(0))
    return F.when(count > 0, total / count)


def accuracy_from_counts() -> Column:
    hits = sum((F.col(f"tp_{k}") for k in CLASSES), F.lit(0))
    return F.try_divide(hits.cast("double"), F.col("n").cast("double"))


def sensitivity_from_counts() -> Column:
    """Unweighted mean over classes present among labels of TP / (TP + FN)."""
    vals = [F.col(f"tp_{k}") / F.col(f"nl_{k}") for k in CLASSES]
    return _mean_of(vals, [F.col(f"nl_{k}") > 0 for k in CLASSES])


def specificity_from_counts() -> Column:
    """Unweighted mean over classes present among labels of TN / (TN + FP); classes with no negatives skipped."""
    vals, present = [], []
    for k in CLASSES:
        negatives = F.col("n") - F.col(f"nl_{k}")
        tn = negatives - (F.col(f"np_{k}") - F.col(f"tp_{k}"))
        vals.append(F.try_divide(tn.cast("double"), negatives.cast("double")))
        present.append((F.col(f"nl_{k}") > 0) & (negatives > 0))
    return _mean_of(vals, present)


def accuracy(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    return class_counts(df, groups, label).select(*groups, accuracy_from_counts().alias("accuracy"))


def macro_sensitivity(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    return class_counts(df, groups, label).select(*groups, sensitivity_from_counts().alias("sensitivity"))


def macro_specificity(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    return class_counts(df, groups, label).select(*groups, specificity_from_counts().alias("specificity"))


# --- score distributions --------------------------------------------------------------------

def score_counts(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    """Per group, class k and distinct value of pred_k: how many rows of each label hold it.

    Columns: groups, ``cls``, ``score``, ``c_0``..``c_3``. The four class views are
    produced by one explode, so the input is scanned once.
    """
    views = F.explode(F.array(*[F.struct(F.lit(k).alias("cls"), F.col(f"pred_{k}").alias("score"))
                                for k in CLASSES]))
    d = df.select(*groups, F.col(label).alias("_label"), views.alias("_v")).select(
        *groups, "_label", "_v.cls", "_v.score")
    return d.groupBy(*groups, "cls", "score").agg(
        *[F.count(F.when(F.col("_label") == c, 1)).alias(f"c_{c}") for c in CLASSES])


def counts_below(counts: DataFrame, keys: Sequence[str], value: str, count_cols: Sequence[str],
                 buckets: int | None = None) -> DataFrame:
    """Add ``below_<c>``: the sum of ``c`` over rows of the same keys with a smaller ``value``.

    ``counts`` must hold one row per (keys, value). The rows are dealt out in the order of keys and value
    into ranges of about equal size, as many as ``buckets`` or the session's shuffle partitions, and
    written once. However closely the values crowd, no range holds more than its share. The totals of a
    range are one row per key, whose running sum gives the offsets of the next ones.
    """
    keys = list(keys)
    order = [F.col(c) for c in [*keys, value]]
    ranged = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    c = materialize(ranged.withColumn("_range", F.spark_partition_id()))
    totals = c.groupBy(*keys, "_range").agg(*[F.sum(x).alias(f"_t_{x}") for x in count_cols])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[F.coalesce(F.sum(f"_t_{x}").over(before), F.lit(0)).alias(f"_o_{x}") for x in count_cols])
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (c.join(offsets, [*keys, "_range"], "left")
            .withColumns({f"below_{x}": F.col(f"_o_{x}") + F.coalesce(F.sum(x).over(inside), F.lit(0)) for x in count_cols})
            .drop("_range", *[f"_o_{x}" for x in count_cols]))


def _pairwise_auc(with_below: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean of A(i|j) over ordered pairs of present classes from per-score counts."""
    aggs = []
    for j in CLASSES:
        aggs.append(F.sum(F.col("c_self") * (F.col(f"below_c_{j}") + F.col(f"c_{j}") / 2.0)).alias(f"u_{j}"))
        aggs.append(F.sum(f"c_{j}").alias(f"n_{j}"))
    self_count = F.col("c_0")
    for k in CLASSES[1:]:
        self_count = F.when(F.col("cls") == k, F.col(f"c_{k}")).otherwise(self_count)
    per_class = with_below.withColumn("c_self", self_count).groupBy(*groups, "cls").agg(*aggs)
    pairs = []
    n_self = F.col("n_0")
    for k in CLASSES[1:]:
        n_self = F.when(F.col("cls") == k, F.col(f"n_{k}")).otherwise(n_self)
    for j in CLASSES:
        ok = (F.col("cls") != j) & (n_self > 0) & (F.col(f"n_{j}") > 0)
        pairs.append(F.when(ok, F.col(f"u_{j}") / (n_self * F.col(f"n_{j}"))))
    pair_values = F.filter(F.array(*pairs), lambda v: v.isNotNull())
    per_class = per_class.select(*groups, pair_values.alias("a"))
    return (per_class.select(*groups, F.explode("a").alias("a"))
            .groupBy(*groups).agg(F.avg("a").alias("roc_auc")))


def hand_till_auc(df: DataFrame, groups: Sequence[str], label: str = "award_votes",
                  buckets: int | None = None) -> DataFrame:
    """Exact Hand-Till (2001) multiclass AUC per group; ties count one half."""
    counts = score_counts(df, groups, label)
    below = counts_below(counts, [*groups, "cls"], "score", [f"c_{c}" for c in CLASSES], buckets)
    return _pairwise_auc(below, groups)


# Bins per unit of log odds, and the largest log odds told apart.
BINS_PER_LOG_ODDS = 2048
LARGEST_LOG_ODDS = 36


def score_histogram(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    """Per group, class k and bin of pred_k: how many rows of each label fall there (``c_0`` to ``c_3``).

    Bins are equal steps of the log odds, fine enough to tell apart scores that differ by a twentieth of a
    percent of themselves, however close to 0. Their number is bounded, and histograms of parts of the rows add up to
    that of the whole.
    """
    views = F.explode(F.array(*[F.struct(F.lit(k).alias("cls"), F.col(f"pred_{k}").alias("score")) for k in CLASSES]))
    d = df.select(*groups, F.col(label).alias("_label"), views.alias("_v")).select(*groups, "_label", "_v.cls", "_v.score")
    odds = F.ln(F.greatest(F.col("score"), F.lit(1e-300)) / F.greatest(1 - F.col("score"), F.lit(1e-300)))
    step = F.floor(F.greatest(F.least(odds, F.lit(LARGEST_LOG_ODDS)), F.lit(-LARGEST_LOG_ODDS)) * BINS_PER_LOG_ODDS).cast("int")
    return d.groupBy(*groups, "cls", step.alias("score")).agg(*[F.count(F.when(F.col("_label") == c, 1)).alias(f"c_{c}") for c in CLASSES])


def auc_from_histogram(histogram: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Hand-Till AUC per group from ``score_histogram``; scores in one bin count as ties."""
    w = Window.partitionBy(*groups, "cls").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return _pairwise_auc(histogram.withColumns({f"below_c_{c}": F.coalesce(F.sum(f"c_{c}").over(w), F.lit(0)) for c in CLASSES}), groups)


def approx_hand_till_auc(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    """Hand-Till AUC from a score histogram per group and class, so that memory does not grow with the rows.

    The error of each A(i|j) is at most half the share of (i, j) pairs that fall in one bin but differ.
    """
    return auc_from_histogram(score_histogram(df, groups, label), groups)


def roc_curve(df: DataFrame, groups: Sequence[str], label: str = "award_votes",
              buckets: int | None = None) -> DataFrame:
    """One-vs-rest ROC points per group and class, with the two end points.

    For each distinct pred_k value t: sensitivity = share of class-k rows with
    pred_k >= t, specificity = share of other rows with pred_k < t.
    """
    counts = score_counts(df, groups, label)
    self_count = F.col("c_0")
    for k in CLASSES[1:]:
        self_count = F.when(F.col("cls") == k, F.col(f"c_{k}")).otherwise(self_count)
    c = counts.select(*groups, "cls", "score",
                      self_count.alias("pos"),
                      (F.col("c_0") + F.col("c_1") + F.col("c_2") + F.col("c_3") - self_count).alias("neg"))
    below = counts_below(c, [*groups, "cls"], "score", ["pos", "neg"], buckets)
    # Class totals as an aggregate (one row per group and class) joined back, so no
    # task has to hold every distinct score of a class.
    totals = below.groupBy(*groups, "cls").agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = below.join(totals, [*groups, "cls"]).where((F.col("_P") > 0) & (F.col("_N") > 0))
    points = pts.select(*groups, F.col("cls").alias("class"), F.col("score").alias("threshold"),
                        ((F.col("_P") - F.col("below_pos")) / F.col("_P")).alias("sensitivity"),
                        (F.col("below_neg") / F.col("_N")).alias("specificity"))
    ends = (pts.select(*groups, F.col("cls").alias("class")).distinct()
            .select(*groups, "class",
                    F.explode(F.array(F.struct(F.lit(1.0).alias("sensitivity"), F.lit(0.0).alias("specificity")),
                                      F.struct(F.lit(0.0).alias("sensitivity"), F.lit(1.0).alias("specificity"))))
                    .alias("e"))
            .select(*groups, "class", F.lit(None).cast("double").alias("threshold"),
                    "e.sensitivity", "e.specificity"))
    return points.unionByName(ends)


def all_metrics(df: DataFrame, groups: Sequence[str], label: str = "award_votes") -> DataFrame:
    """Long table of (groups, metric, estimate) for the four metrics."""
    keys = list(groups) or ["_all"]
    d = df if groups else df.withColumn("_all", F.lit(0))
    counts = class_counts(d, keys, label).select(
        *keys, accuracy_from_counts().alias("accuracy"),
        sensitivity_from_counts().alias("sensitivity"), specificity_from_counts().alias("specificity"))
    wide = counts.join(hand_till_auc(d, keys, label), keys, "full")
    long = wide.unpivot(keys, METRIC_NAMES, "metric", "estimate")
    return long if groups else long.drop("_all")


def summarize_metrics(per_set: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean, number of sets with a value and standard error per (groups, metric)."""
    return (per_set.groupBy(*groups, "metric")
            .agg(F.avg("estimate").alias("mean"), F.count("estimate").alias("n"),
                 (F.stddev_samp("estimate") / F.sqrt(F.count("estimate"))).alias("std_err")))
