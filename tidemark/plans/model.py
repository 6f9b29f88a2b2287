"""Churn models on Spark ML: fitted preprocessing, classifiers, calibration.

Preprocessing statistics (medians, rare levels, modes) are learned on the
training rows with distributed aggregates; only the small fitted constants
reach the driver, where they become pipeline stages, so the fitted pipeline
scores any frame on the executors and can be saved with the model.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contract as C
from tidemark.functions.frames import features_long, text_long
from tidemark.operators.ranking import exact_quantiles
from tidemark.session import cut_lineage

RARE_LEVEL_ROWS = 25
LOGISTIC_C = 0.5
FOLDS = 3
MAX_ROUNDS = 300
# Boosting stops when the hold-out loss has not improved for so many rounds.
PATIENCE_ROUNDS = 25
# Few rows mostly stop early, so they first get so many rounds only. More rounds
# never change earlier ones, so this decides about time, not about the model.
FIRST_ROUNDS = 100
FEW_ROWS = 10_000
# With fewer rows, starting a task takes longer than its pass over them; with more, they crowd its memory.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 25_000, 500_000


@dataclass
class Preprocessing:
    """Constants learned on the training rows."""

    fill: dict[str, float | None]  # numeric feature -> median (None when all null)
    null_rows: dict[str, int]  # numeric feature -> null rows in train
    levels: dict[str, list[tuple[str | None, int]]]  # text feature -> (level, rows)
    modes: dict[str, float]  # boolean feature -> most frequent value (0/1)
    baseline_text: dict[str, str | None] = field(default_factory=dict)
    baseline_number: dict[str, float] = field(default_factory=dict)

    @property
    def indicators(self) -> list[str]:
        return [f for f in C.NUMERIC_FEATURES if self.null_rows.get(f, 0) > 0]


def _medians(train: DataFrame, features: tuple[str, ...]) -> dict[str, float | None]:
    long = features_long(train, features, []).where(F.col("value").isNotNull())
    rows = exact_quantiles(long, ["feature"], "value", [0.5], midpoint_mean=True).collect()
    out: dict[str, float | None] = {f: None for f in features}
    out.update({r["feature"]: float(r["value"]) for r in rows})
    return out


def fit_preprocessing(train: DataFrame) -> Preprocessing:
    """Learn fill values, indicators, one-hot levels and modes from train rows."""
    counts = train.agg(
        *[F.count_if(F.col(f).isNull()).alias(f"n_{f}") for f in C.NUMERIC_FEATURES],
        *[F.count_if(F.col(f)).alias(f"t_{f}") for f in C.BOOLEAN_FEATURES],
        *[F.count_if(~F.col(f)).alias(f"f_{f}") for f in C.BOOLEAN_FEATURES],
    ).first()
    null_rows = {f: int(counts[f"n_{f}"]) for f in C.NUMERIC_FEATURES}
    # Most frequent value, the smaller one (False) on ties.
    modes = {f: 1.0 if counts[f"t_{f}"] > counts[f"f_{f}"] else 0.0 for f in C.BOOLEAN_FEATURES}
    level_rows = (
        text_long(train, C.CATEGORICAL_FEATURES, [])
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    levels: dict[str, list[tuple[str | None, int]]] = {f: [] for f in C.CATEGORICAL_FEATURES}
    for r in level_rows:
        levels[r["feature"]].append((r["value"], int(r["rows"])))
    for f in levels:
        levels[f].sort(key=lambda lv: (lv[0] is not None, lv[0] or ""))
    medians = _medians(train, C.ORDERED_FEATURES)
    baseline_text = {}
    for f, lv in levels.items():
        present = [(v, n) for v, n in lv if v is not None]
        baseline_text[f] = min(present, key=lambda x: (-x[1], x[0]))[0] if present else None
    baseline_number = {f: (medians[f] if medians[f] is not None else 0.0) for f in C.ORDERED_FEATURES}
    fill = {f: medians[f] for f in C.NUMERIC_FEATURES}
    return Preprocessing(fill, null_rows, levels, modes, baseline_text, baseline_number)


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def preprocessing_stages(prep: Preprocessing) -> tuple[list[Transformer], list[str]]:
    """Pipeline stages turning contract columns into a ``features`` vector."""
    exprs, numeric_cols, other_cols = [], [], []
    for f in C.NUMERIC_FEATURES:
        fill = prep.fill[f] if prep.fill[f] is not None else 0.0
        exprs.append(f"coalesce(CAST(`{f}` AS DOUBLE), {fill!r}) AS `num__{f}`")
        numeric_cols.append(f"num__{f}")
    for f in prep.indicators:
        exprs.append(f"CASE WHEN `{f}` IS NULL THEN 1.0 ELSE 0.0 END AS `ind__{f}`")
        numeric_cols.append(f"ind__{f}")
    for f in C.CATEGORICAL_FEATURES:
        kept = [v for v, n in prep.levels[f] if n >= RARE_LEVEL_ROWS]
        rare = [v for v, n in prep.levels[f] if n < RARE_LEVEL_ROWS]
        for i, v in enumerate(kept):
            cond = f"`{f}` IS NULL" if v is None else f"`{f}` = {_sql_literal(v)}"
            exprs.append(f"CASE WHEN {cond} THEN 1.0 ELSE 0.0 END AS `oh__{f}__{i}`")
            other_cols.append(f"oh__{f}__{i}")
        if rare:
            conds = [f"`{f}` IS NULL" if v is None else f"`{f}` = {_sql_literal(v)}" for v in rare]
            exprs.append(f"CASE WHEN {' OR '.join(conds)} THEN 1.0 ELSE 0.0 END AS `oh__{f}__rare`")
            other_cols.append(f"oh__{f}__rare")
    for f in C.BOOLEAN_FEATURES:
        exprs.append(f"coalesce(CAST(`{f}` AS DOUBLE), {prep.modes[f]!r}) AS `bool__{f}`")
        other_cols.append(f"bool__{f}")
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    numeric = VectorAssembler(inputCols=numeric_cols, outputCol="_numeric", handleInvalid="keep")
    scaled = StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["_scaled", *other_cols], outputCol="features")
    return [sql, numeric, scaled, features], other_cols


def class_weight_column(train: DataFrame) -> tuple[Column, int]:
    """Balanced weight expression n / (2 n_c) and the train row count."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label")).alias("p")).first()
    n, p = int(row["n"]), int(row["p"])
    if p == 0 or p == n:
        raise ValueError("training rows need both label classes")
    return F.when(F.col("label"), F.lit(n / (2.0 * p))).otherwise(F.lit(n / (2.0 * (n - p)))), n


def logistic_regression(n_rows: int) -> LogisticRegression:
    # Same objective as an L2 penalty with inverse strength C on weighted
    # losses: regParam = 1 / (C * sum of weights), and balanced weights sum to n.
    return LogisticRegression(
        featuresCol="features", labelCol="_y", weightCol="_w", regParam=1.0 / (LOGISTIC_C * n_rows),
        elasticNetParam=0.0, standardization=False, maxIter=300, tol=1e-6,
    )


def boosted_trees(rounds: int) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol="_y", weightCol="_w", maxIter=rounds, stepSize=0.06,
        maxDepth=4, minInstancesPerNode=40, seed=20260301,
    )


def stopping_round(losses: list[float], patience: int = PATIENCE_ROUNDS) -> int | None:
    """The best round (from 1) once ``patience`` rounds in a row did not improve on it, else None."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1
    return None


def first_rounds(boosted: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` rounds."""
    sc = SparkContext._active_spark_context
    ml, java = sc._jvm.org.apache.spark.ml, boosted._java_obj
    trees = sc._gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(java.trees()[:rounds], java.treeWeights()[:rounds], strict=True)):
        trees[i], weights[i] = tree, weight
    return boosted._copyValues(GBTClassificationModel(ml.classification.GBTClassificationModel(boosted.uid, trees, weights)))


def concurrently(spark: SparkSession, job: Callable, items: list) -> list:
    """``job`` of every item, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


def fit_boosted(searched: DataFrame, n_rows: int, parts: list[DataFrame]) -> list[GBTClassificationModel]:
    """Boosted trees on all rows of each part, with as many rounds as early stopping keeps on ``searched``.

    The models grow while the number of rounds is looked for, and lose their
    later rounds. Spark's own early stopping has no patience: it ends at the
    first round without improvement, which can be the second.
    """
    fitted, held_out = searched.where(~F.col("_holdout")), searched.where("_holdout")
    for rounds in [FIRST_ROUNDS, MAX_ROUNDS] if n_rows < FEW_ROWS else [MAX_ROUNDS]:
        probe, *boosted = concurrently(searched.sparkSession, lambda rows: boosted_trees(rounds).fit(rows), [fitted, *parts])
        losses = probe.evaluateEachIteration(held_out)
        best = stopping_round(losses)
        if best:
            break
    return [first_rounds(b, best or losses.index(min(losses)) + 1) for b in boosted]


def pass_tasks(n_rows: int, cores: int) -> int:
    """Tasks for one of the many passes over the training rows."""
    return max(1, min(n_rows // LEAST_TASK_ROWS, cores), -(-n_rows // MOST_TASK_ROWS))


def training_vectors(train: DataFrame) -> tuple[PipelineModel, DataFrame, int]:
    """Fitted preprocessing, the training rows as vectors, and their number.

    The vectors are written once, in evenly filled partitions: a classifier
    passes over them hundreds of times.
    """
    stages, _ = preprocessing_stages(fit_preprocessing(train))
    weight, n = class_weight_column(train)
    holdout = F.pmod(F.xxhash64("reference_date", "account_id"), F.lit(100)) < 15
    frame = train.withColumns({"_y": F.col("label").cast("double"), "_w": weight, "_holdout": holdout})
    prepared = Pipeline(stages=stages).fit(frame)
    vectors = prepared.transform(frame).select("features", "_y", "_w", "_holdout")
    tasks = pass_tasks(n, train.sparkSession.sparkContext.defaultParallelism)
    return prepared, cut_lineage(vectors.repartition(tasks)), n


def fit_parts(parts: list[DataFrame], algorithm: str, whole: DataFrame | None = None) -> list[PipelineModel]:
    """Preprocessing and classifier fitted on each part of the train rows.

    Boosted models share the number of rounds that early stopping keeps on
    ``whole``, by default the first part.
    """
    if algorithm not in ("logistic", "boosting"):
        raise ValueError(f"unknown algorithm {algorithm!r}")
    spark = parts[0].sparkSession
    searched = [whole] if whole is not None and algorithm == "boosting" else []
    vectors = concurrently(spark, training_vectors, [*parts, *searched])
    prepared = vectors[: len(parts)]
    if algorithm == "logistic":
        classifiers = concurrently(spark, lambda p: logistic_regression(p[2]).fit(p[1]), prepared)
    else:
        _, rows, n = vectors[-1] if searched else vectors[0]
        classifiers = fit_boosted(rows, n, [p[1] for p in prepared])
    return [PipelineModel([*p[0].stages, c]) for p, c in zip(prepared, classifiers, strict=True)]


def fit(train: DataFrame, algorithm: str) -> PipelineModel:
    """Preprocessing and classifier fitted on train rows only."""
    return fit_parts([train], algorithm)[0]


def positive_probability(model: PipelineModel, rows: DataFrame, out: str = "probability_raw") -> DataFrame:
    """Rows with the model's churn probability (JVM-side vector access)."""
    keep = rows.columns
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias(out))


def fold_sizes(class_counts: list[int], folds: int = FOLDS) -> list[list[int]]:
    """Rows of each class per fold for stratified k-fold.

    Labels sorted by class are dealt round-robin to the folds, which fixes
    how many rows of each class each fold receives (sizes differ by at most
    one); ``sizes[k][f]`` is the count for class ``k`` in fold ``f``.
    """
    dealt = lambda rows, fold: (rows - fold + folds - 1) // folds  # of the first rows, those dealt to the fold
    starts = [sum(class_counts[:k]) for k in range(len(class_counts))]
    return [[dealt(start + n, f) - dealt(start, f) for f in range(folds)] for start, n in zip(starts, class_counts, strict=True)]


def stratified_folds(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Train rows with ``_fold``: per class, consecutive rows in key order fill the
    folds in turn with the stratified sizes. Positions come from a distributed
    global rank, not from one ordered window.
    """
    from tidemark.operators.topk import global_rank

    counts = {r["label"]: int(r["n"]) for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = [c for c in (False, True) if counts.get(c)]
    sizes = fold_sizes([counts[c] for c in classes], folds)
    ranked = global_rank(train, [F.col("label"), F.col("reference_date"), F.col("account_id")], "_pos")
    fold = F.lit(None).cast("int")
    for k, c in enumerate(classes):
        start = sum(counts[x] for x in classes[:k])
        position = F.col("_pos") - 1 - F.lit(start)
        bounds = [sum(sizes[k][: f + 1]) for f in range(folds)]
        in_class = F.when(position < bounds[0], 0)
        for f in range(1, folds):
            in_class = in_class.when(position < bounds[f], f)
        fold = F.when(F.col("label") == F.lit(c), in_class).otherwise(fold)
    return ranked.withColumn("_fold", fold.cast("int")).drop("_pos")


@dataclass
class CalibratedModel:
    """Cross-fitted members: (classifier pipeline, isotonic map) per fold."""

    members: list[tuple[PipelineModel, IsotonicRegressionModel]]

    def probability(self, rows: DataFrame, out: str = "probability") -> DataFrame:
        keep = rows.columns
        scored = rows
        for i, (model, iso) in enumerate(self.members):
            raw = positive_probability(model, scored, "_raw")
            mapped = iso.setFeaturesCol("_raw").setPredictionCol(f"_cal{i}").transform(raw)
            scored = mapped.drop("_raw")
        mean = sum((F.col(f"_cal{i}") for i in range(len(self.members))), F.lit(0.0)) / len(self.members)
        return scored.select(*keep, mean.alias(out))


def fit_calibrated(train: DataFrame, algorithm: str, folds: int = FOLDS) -> CalibratedModel:
    """Fit on two folds, calibrate isotonically on the third, for each fold.

    The folds are fitted as concurrent Spark jobs. Boosted members share one
    number of rounds, found by early stopping on the whole train split. The
    folds are dealt once and written, as every fit passes over them many times.
    """
    tagged = cut_lineage(stratified_folds(train, folds))
    models = fit_parts([tagged.where(F.col("_fold") != k).drop("_fold") for k in range(folds)], algorithm, train)

    def member(k: int) -> tuple[PipelineModel, IsotonicRegressionModel]:
        held = tagged.where(F.col("_fold") == k).drop("_fold")
        raw = positive_probability(models[k], held, "_raw").withColumn("_y", F.col("label").cast("double"))
        return models[k], IsotonicRegression(featuresCol="_raw", labelCol="_y", isotonic=True).fit(raw)

    return CalibratedModel(concurrently(train.sparkSession, member, list(range(folds))))


def baseline_rows(prep: Preprocessing) -> list[tuple[str, float | None, str | None]]:
    """(feature, baseline_number, baseline_text) for the 33 contract features."""
    out = []
    for f in C.FEATURE_NAMES:
        if f in C.CATEGORICAL_FEATURES:
            out.append((f, None, prep.baseline_text.get(f)))
        else:
            out.append((f, float(prep.baseline_number.get(f, 0.0)), None))
    return out


def one_hot_level_rows(prep: Preprocessing) -> list[tuple[str, str | None, int, bool]]:
    return [
        (f, v, n, n >= RARE_LEVEL_ROWS) for f in C.CATEGORICAL_FEATURES for v, n in prep.levels[f]
    ]


def missing_indicator_rows(prep: Preprocessing) -> list[tuple[str, int, bool, float | None]]:
    return [(f, prep.null_rows[f], prep.null_rows[f] > 0, prep.fill[f]) for f in C.NUMERIC_FEATURES]
