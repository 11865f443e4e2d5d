"""Classifiers on pyspark.ml: flat, per group, one-vs-rest and hierarchical.

Every fit is a distributed job, of `pyspark.ml` or, for support-vector machines
with many labels, over packed blocks of rows (see `descent`).
Only the label dictionary (the distinct label values) and model
parameters reach the driver. Predictions are turned back into label text
with a literal array lookup, so scoring stays one narrow `transform`.

Many small fits (one per division, label or merged region) run from a
bounded thread pool; their rows are written once, partitioned by the
group key, so each fit reads only its own partition.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprobe.operators import descent
from railprobe.operators.binned_trees import fit_bins
from railprobe.session import broadcast_if_small, materialize

# Concurrent fits when many small models are trained.
FIT_THREADS = 8
# Most files that hold the rows of one group.
FILES_PER_GROUP = 8
# A perceptron learns from packed blocks where there are more train rows; below, starting Python for each pass costs more.
PACKED_FROM = 500_000
# Spark's deepest tree; used where a tree should grow without a depth limit.
UNLIMITED_DEPTH = 30

FEATURES = "_features"
LABEL_INDEX = "_label_idx"
PREDICTION = "_pred"


@dataclass
class FittedClassifier:
    """A fitted pipeline and the label text of each class index."""
    model: PipelineModel
    labels: list[str]
    features: list[str]

    def predict(self, df: DataFrame, out: str = "prediction", keep: Iterable[str] | None = None) -> DataFrame:
        """Add `out`, the predicted label text; other model columns are dropped."""
        cols = list(keep) if keep is not None else df.columns
        scored = self.model.transform(df)
        lookup = F.array(*[F.lit(v) for v in self.labels])
        return scored.select(*cols, F.element_at(lookup, F.col(PREDICTION).cast("int") + 1).alias(out))

    def predict_with_probability(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add `out`, the predicted label text, and `probability`, the model's probability for it."""
        scored = self.model.transform(df)
        lookup = F.array(*[F.lit(v) for v in self.labels])
        return scored.select(*df.columns, F.element_at(lookup, F.col(PREDICTION).cast("int") + 1).alias(out),
                             F.array_max(vector_to_array("probability")).alias("probability"))

    def class_score(self, df: DataFrame, label: str, out: str = "score") -> DataFrame:
        """Add `out`, the probability that the model gives to `label`; 0 for a label it never saw."""
        place = self.labels.index(label) + 1 if label in self.labels else 0
        share = F.element_at(vector_to_array("probability"), place) if place else F.lit(0.0)
        return self.model.transform(df).select(*df.columns, share.alias(out))


def svm_margin(train: DataFrame, test: DataFrame, features: list[str], label: str, positive: str,
               out: str = "score", max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """`test` with `out`, the margin of a linear SVM that tells `positive` from all other labels.

    Features are standardised on the train rows. Without train rows of both kinds every margin is 0.
    """
    told = train.withColumn("_y", F.coalesce(F.col(label) == F.lit(positive), F.lit(False)).cast("double"))
    if told.select("_y").distinct().count() < 2:
        return test.withColumn(out, F.lit(0.0))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol=FEATURES, withMean=True, withStd=True),
        LinearSVC(maxIter=max_iter, regParam=reg, standardization=False, featuresCol=FEATURES, labelCol="_y",
                  rawPredictionCol="_margins")]).fit(told)
    return model.transform(test).select(*test.columns, vector_to_array("_margins")[1].alias(out))


EstimatorFactory = Callable[[int, int], object]


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> EstimatorFactory:
    """Gini decision tree. Deep trees cache each row's node id between
    levels (checkpointed to the checkpoint folder) instead of walking
    every row down the tree again at each level."""
    deep = max_depth > 10
    return lambda d, c: DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed,
                                               cacheNodeIds=deep, checkpointInterval=10)


def random_forest(trees: int = 10, max_depth: int = 10, seed: int = 42) -> EstimatorFactory:
    """Bootstrapped forest with sqrt(d) features per split."""
    return lambda d, c: RandomForestClassifier(numTrees=trees, maxDepth=max_depth, bootstrap=True,
                                               featureSubsetStrategy="sqrt", seed=seed)


def perceptron(hidden: tuple[int, ...] = (5, 2), seed: int = 1, max_iter: int = 200) -> EstimatorFactory:
    """Multilayer perceptron trained with L-BFGS."""
    return lambda d, c: MultilayerPerceptronClassifier(layers=[d, *hidden, max(c, 2)], solver="l-bfgs",
                                                       seed=seed, maxIter=max_iter)


def linear_svm_one_vs_rest(train: DataFrame, test: DataFrame, features: list[str], label: str,
                           keep: list[str], max_iter: int = 100, reg: float = 0.01) -> DataFrame:
    """Linear SVMs, one per class against the rest, on features standardised
    on the train rows; each test row gets the class with the highest margin
    (ties to the smaller label).

    All classes learn from the same passes over one packed train table.
    """
    return _svm_one_vs_rest(train, test, features, label, keep, lambda x: x, max_iter, reg)


def random_waves(n_features: int, waves: int, seed: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function from standardised features to cosines of random projections of them.

    The inner product of two such vectors is close to a Gaussian of their
    distance, exp(-d^2 / number of features), so that a flat border between
    these vectors is a curved one between the features.
    """
    draw = np.random.default_rng(seed)
    turn = draw.normal(0, np.sqrt(2 / n_features), (n_features, waves))
    shift = draw.uniform(0, 2 * np.pi, waves)
    return lambda x: np.sqrt(2 / waves) * np.cos(x @ turn + shift)


def curved_svm_one_vs_rest(train: DataFrame, test: DataFrame, features: list[str], label: str, keep: list[str],
                           waves: int = 100, max_iter: int = 30, reg: float = 1e-3, seed: int = 42) -> DataFrame:
    """`linear_svm_one_vs_rest` on random waves of the features, which separates classes that no line can.

    The waves of a block of rows are made where they are needed and never stored.
    """
    return _svm_one_vs_rest(train, test, features, label, keep, random_waves(len(features), waves, seed), max_iter, reg)


def _svm_one_vs_rest(train: DataFrame, test: DataFrame, features: list[str], label: str, keep: list[str],
                     lift: Callable[[np.ndarray], np.ndarray], max_iter: int, reg: float) -> DataFrame:
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    if not classes:
        return test.select(*keep, F.lit(None).cast("string").alias("prediction"))
    told = train.agg(*[F.avg(f) for f in features], *[F.stddev(f) for f in features]).first()
    mean = np.array(told[:len(features)])
    spread = np.array([v or 1.0 for v in told[len(features):]])  # a constant feature stays 0

    def lifted(x: np.ndarray) -> np.ndarray:
        return lift((x - mean) / spread)

    blocks = descent.numeric_blocks(train, features, label, classes)
    weights, offsets = descent.svm_borders(blocks, lifted, len(classes), max_iter, reg)
    blocks.unpersist()

    @F.pandas_udf("int")
    def widest(rows: pd.DataFrame) -> pd.Series:
        return pd.Series((lifted(rows.to_numpy(float)) @ weights + offsets).argmax(axis=1))

    place = widest(F.struct(*[F.col(f).cast("double") for f in features]))
    return test.select(*keep, F.element_at(F.array(*[F.lit(c) for c in classes]), place + 1).alias("prediction"))


def fit_label_indexer(train: DataFrame, label: str) -> tuple[StringIndexerModel, list[str]]:
    """The indexer of the labels of the train rows, in ascending order, and the labels.

    Classifiers need two classes; a single label gets a second one that no row has.
    """
    indexer = StringIndexer(inputCol=label, outputCol=LABEL_INDEX, stringOrderType="alphabetAsc").fit(train)
    labels = list(indexer.labels)
    if len(labels) == 1:
        indexer = StringIndexerModel.from_labels([*labels, f"not {labels[0]}"], inputCol=label, outputCol=LABEL_INDEX)
    return indexer, labels


def fit_classifier(train: DataFrame, features: list[str], label: str, estimator: EstimatorFactory,
                   standardize: bool = False) -> FittedClassifier:
    """Fit assembler (+ scaler) + estimator on `train`; labels are indexed
    from the train rows in ascending order."""
    indexer, labels = fit_label_indexer(train, label)
    stages = [VectorAssembler(inputCols=features, outputCol="_raw" if standardize else FEATURES)]
    if standardize:
        stages.append(StandardScaler(inputCol="_raw", outputCol=FEATURES, withMean=True, withStd=True))
    est = estimator(len(features), len(labels))
    est.setFeaturesCol(FEATURES).setLabelCol(LABEL_INDEX).setPredictionCol(PREDICTION)
    indexed = indexer.transform(train)
    if isinstance(est, MultilayerPerceptronClassifier) and train.count() > PACKED_FROM:
        prepared = Pipeline(stages=stages).fit(indexed)
        model = PipelineModel(stages=[*prepared.stages, fit_packed_perceptron(est, prepared.transform(indexed))])
    else:
        model = Pipeline(stages=[*stages, est]).fit(indexed)
    return FittedClassifier(model, labels, features)


def fit_packed_perceptron(est: MultilayerPerceptronClassifier, rows: DataFrame) -> MultilayerPerceptronClassificationModel:
    """The perceptron `est`, learned in passes over packed blocks of all `rows`.

    It starts from the weights that `est` would start from and takes as many steps at most.
    """
    layers = est.getLayers()
    inputs = [f"_in{i}" for i in range(layers[0])]
    values = vector_to_array(FEATURES)
    blocks = descent.numeric_blocks(rows.select(LABEL_INDEX, *[values[i].alias(c) for i, c in enumerate(inputs)]),
                                    inputs, LABEL_INDEX, [float(i) for i in range(layers[-1])])
    # Without steps, a fit only wraps the weights that it is given or draws.
    still, one = est.copy({est.maxIter: 0}), rows.limit(1).cache()
    start = still.fit(one).weights.toArray()
    weights = descent.perceptron_weights(blocks, layers, start, est.getMaxIter())
    blocks.unpersist()
    return still.setInitialWeights(Vectors.dense(weights)).fit(one)


def fit_categorical_tree(train: DataFrame, features: list[str], label: str, max_depth: int = 5) -> FittedClassifier:
    """Gini tree with every feature nominal: each feature is indexed so the
    assembled vector carries nominal metadata, and maxBins covers the
    largest arity."""
    arities = train.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_distinct(f).alias(f) for f in features]).first()
    largest = max(arities[f] for f in features) + 1
    max_bins = max(32, largest)
    if arities["_rows"] < largest:  # Spark wants as many rows as categories; rows given twice make the same tree
        train = train.union(train)
    indexer, labels = fit_label_indexer(train, label)
    feat_idx = [StringIndexer(inputCol=f, outputCol=f"_i_{f}", stringOrderType="alphabetAsc", handleInvalid="keep")
                for f in features]
    stages = [*feat_idx, VectorAssembler(inputCols=[f"_i_{f}" for f in features], outputCol=FEATURES),
              DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=42,
                                     featuresCol=FEATURES, labelCol=LABEL_INDEX, predictionCol=PREDICTION)]
    model = Pipeline(stages=stages).fit(indexer.transform(train))
    return FittedClassifier(model, labels, features)


def train_and_score(rows: DataFrame, features: list[str], label: str, estimator: EstimatorFactory,
                    id_col: str, standardize: bool = False, test_flag: str = "is_test") -> DataFrame:
    """Fit on train rows and return (id, label, prediction) for the test rows."""
    train = rows.filter(~F.col(test_flag))
    test = rows.filter(F.col(test_flag))
    fitted = fit_classifier(train, features, label, estimator, standardize)
    return fitted.predict(test, keep=[id_col, label])


def describe_tree(fitted: FittedClassifier) -> str:
    """The fitted tree's split rules, with feature names and label text."""
    text = fitted.model.stages[-1].toDebugString
    text = re.sub(r"feature (\d+)", lambda m: fitted.features[int(m.group(1))], text)
    return re.sub(r"Predict: (\d+)\.0", lambda m: f"Predict: {fitted.labels[int(m.group(1))]}", text)


def held_out_accuracy(scored: DataFrame, label: str, pred: str = "prediction") -> tuple[int, float | None]:
    """(test rows, share predicted right) as scalars."""
    r = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.avg(F.coalesce(F.col(label) == F.col(pred), F.lit(False)).cast("double")).alias("a")).first()
    return r["n"], r["a"]


@dataclass
class GroupResult:
    key: tuple
    records: int
    train_rows: int
    test_rows: int
    classes: int
    score: float | None


def fit_per_group(rows: DataFrame, group_cols: list[str], features: list[str], label: str,
                  estimator: EstimatorFactory | None = None, groups: list[tuple] | None = None,
                  test_flag: str = "is_test", threads: int = FIT_THREADS,
                  fit: Callable[[DataFrame], FittedClassifier] | None = None) -> list[GroupResult]:
    """One classifier per group, fit on its train rows and scored on its test rows.

    The rows are written once partitioned by the group columns, so each fit
    prunes to its own partition. They are dealt by group and a salt first, so
    a group is a few files, however many tasks read the input. Group sizes come from one aggregate; a
    group whose train or test side is empty gets a null score. `fit`, when given, fits a group's train
    rows in place of `estimator`.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_GROUP))
    table = materialize(rows.repartition(*group_cols, salt), "groups", partition_by=group_cols)
    sizes = {tuple(r[c] for c in group_cols): (r["n"], r["n_train"], r["n_test"], r["classes"]) for r in
             table.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(~F.col(test_flag)).alias("n_train"),
                                            F.count_if(F.col(test_flag)).alias("n_test"),
                                            F.count_distinct(label).alias("classes")).collect()}
    keys = sorted(sizes, key=lambda k: tuple("" if v is None else str(v) for v in k)) if groups is None else groups

    def run(key: tuple) -> GroupResult:
        n, n_train, n_test, classes = sizes.get(key, (0, 0, 0, 0))
        if n_train == 0 or n_test == 0:
            return GroupResult(key, n, n_train, n_test, classes, None)
        cond = F.lit(True)
        for c, v in zip(group_cols, key):
            cond = cond & F.col(c).eqNullSafe(F.lit(v))
        part = table.filter(cond)
        train = part.filter(~F.col(test_flag))
        fitted = fit(train) if fit else fit_classifier(train, features, label, estimator)
        _, acc = held_out_accuracy(fitted.predict(part.filter(F.col(test_flag)), keep=[label]), label)
        return GroupResult(key, n, n_train, n_test, classes, acc)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(run, keys))


def fit_one_vs_rest(train: DataFrame, features: list[str], label: str, classes: list[str],
                    max_depth: int = 5, threads: int = FIT_THREADS) -> dict[str, PipelineModel]:
    """A binary tree per class telling it (1) from every other label (0).

    The rows are read twice, however many classes there are: to cut the
    features into bins, which all trees share, and to count the labels of rows
    with equal bins. The trees learn from these counts.
    """
    bins = fit_bins(train, features)
    cols = bins.getOutputCols()
    counts = bins.transform(train).groupBy(*cols, label).agg(F.count(F.lit(1)).cast("double").alias("_n"))
    cells = counts.groupBy(*cols).agg(F.map_from_entries(F.collect_list(F.struct(label, "_n"))).alias("_labels"),
                                      F.sum("_n").alias("_all"))
    assembler = VectorAssembler(inputCols=cols, outputCol=FEATURES)
    base = assembler.transform(materialize(cells, "label-counts")).select(FEATURES, "_labels", "_all").cache()

    def run(c: str) -> tuple[str, PipelineModel]:
        own = F.coalesce(F.try_element_at("_labels", F.lit(c)), F.lit(0.0))
        data = base.select(FEATURES, F.inline(F.array(F.struct(F.lit(1.0).alias("_y"), own.alias("_n")),
                                                      F.struct(F.lit(0.0).alias("_y"), (F.col("_all") - own).alias("_n"))))).filter("_n > 0")
        tree = DecisionTreeClassifier(maxDepth=max_depth, featuresCol=FEATURES, labelCol="_y", weightCol="_n",
                                      predictionCol=PREDICTION, seed=42).fit(data)
        return c, PipelineModel(stages=[bins, assembler, tree])

    with ThreadPoolExecutor(max_workers=threads) as pool:
        models = dict(pool.map(run, classes))
    base.unpersist()
    return models


def shortlist(df: DataFrame, models: dict[str, PipelineModel], out: str = "shortlist",
              keep: Iterable[str] | None = None) -> DataFrame:
    """Add `out`: the classes whose binary tree of `fit_one_vs_rest` predicts 1, ascending, maybe empty.

    Rows with the same bins have the same list, so the trees score each combination of bins once."""
    kept = list(keep) if keep is not None else df.columns
    if not models:
        return df.select(*kept, F.array().cast("array<string>").alias(out))
    bins, assembler, _ = next(iter(models.values())).stages
    cols, binned = bins.getOutputCols(), bins.transform(df)
    scored = assembler.transform(materialize(binned.select(*cols).distinct(), "bins"))
    flags = []
    for i, (c, pm) in enumerate(sorted(models.items())):
        tree = pm.stages[-1].copy()
        tree.setPredictionCol(f"_p{i}").setRawPredictionCol(f"_r{i}").setProbabilityCol(f"_q{i}")
        scored = tree.transform(scored)
        flags.append(F.when(F.col(f"_p{i}") == 1.0, F.lit(c)))
    listed = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    lists = broadcast_if_small(scored.select(*cols, listed.alias(out)))
    return binned.select(*kept, *cols).join(lists, cols).select(*kept, out)
