"""Classification, clustering and region jobs over the rail defect table.

Rows are prepared the same way for every experiment (text stripped with
blank to null, NaN to null, categorical features coded by first
appearance, rows missing the label or a feature dropped, size < 1000 and
age < 100), and split by the id hash: md5('42:<defect_id>') % 100 < 30 is
held out. Identical copies of a record therefore always share a side.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railprobe.functions.text import clean_text
from railprobe.operators import cleaning, evaluation, grouped_trees, kmeans, knn, models, regions
from railprobe.operators.binned_trees import predict_with_deep_tree
from railprobe.operators.features import prepare_model_rows
from railprobe.operators.yes_no_trees import list_labels
from railprobe.plans.spec import RAIL_SPEC, RAIL_VECTOR, SPLIT_SEED, TEST_PERCENT
from railprobe.session import broadcast_if_small, materialize, materialize_all, scratch_path
from railprobe.sources.tables import DEFECT_CLASSES, RAIL, read_table

S = RAIL_SPEC
SIX = list(S.feature_sets["six"])
JOINT = list(S.feature_sets["joint"])
FOUR = list(S.feature_sets["four"])
THREE = list(S.feature_sets["three"])

# Depth of trees whose depth the experiment leaves open.
DEFAULT_DEPTH = 8
# Chi-squared distance (on shares) under which two regions are merged.
REGION_THRESHOLD = 0.12


def model_rows(spark: SparkSession, data_dir: str, features: list[str], extra: list[str] = ()) -> DataFrame:
    """Prepared, split rows for one feature set, cached for repeated fits."""
    df = read_table(spark, data_dir, RAIL)
    return prepare_model_rows(df, S.id_col, S.label, features, categorical=list(S.categorical),
                              seed=SPLIT_SEED, test_percent=TEST_PERCENT, extra=list(extra)).cache()


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("is_test"))


def _test(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("is_test"))


def tree_continuous(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Decision tree on the six features, codes read as ordered numbers."""
    rows = model_rows(spark, data_dir, SIX)
    return models.train_and_score(rows, SIX, S.label, models.decision_tree(max_depth), S.id_col)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of ten bootstrapped trees on the six features."""
    rows = model_rows(spark, data_dir, SIX)
    return models.train_and_score(rows, SIX, S.label, models.random_forest(10), S.id_col)


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron with hidden layers of 5 and 2 units, inputs standardised on train rows."""
    rows = model_rows(spark, data_dir, SIX)
    return models.train_and_score(rows, SIX, S.label, models.perceptron((5, 2), seed=1), S.id_col,
                                  standardize=True)


def svm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVMs, one against the rest per type, on standardised size, weight, mgt, age."""
    rows = model_rows(spark, data_dir, FOUR)
    return models.linear_svm_one_vs_rest(_train(rows), _test(rows), FOUR, S.label, keep=[S.id_col, S.label])


def curved_svm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-vector machines with curved borders, one against the rest per type, on the same four features."""
    rows = model_rows(spark, data_dir, FOUR)
    return models.curved_svm_one_vs_rest(_train(rows), _test(rows), FOUR, S.label, keep=[S.id_col, S.label])


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact 5-nearest vote on unscaled size, mgt, age."""
    rows = model_rows(spark, data_dir, THREE)
    return knn.knn_classify(_train(rows), _test(rows), THREE, S.label, S.id_col, k)


def bagged_knn(spark: SparkSession, data_dir: str, bags: int = 10, k: int = 5) -> DataFrame:
    """Ten bags of 5-nearest voters on half the rows and two of size, weight, mgt, age."""
    rows = model_rows(spark, data_dir, FOUR)
    return knn.bagged_knn(_train(rows), _test(rows), FOUR, S.label, S.id_col, bags=bags, k=k, seed=SPLIT_SEED)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of tree, forest, bagged neighbours and perceptron on
    the six and joint feature sets: (feature_set, model, n, accuracy)."""
    out = []
    for name, feats in (("six", SIX), ("joint", JOINT)):
        rows = model_rows(spark, data_dir, feats)
        train, test = _train(rows), _test(rows)
        scored = {
            "tree": predict_with_deep_tree(train, test, feats, S.label, [S.id_col, S.label], models.UNLIMITED_DEPTH),
            "forest": models.train_and_score(rows, feats, S.label, models.random_forest(10), S.id_col),
            "bagged_knn": knn.bagged_knn(train, test, feats, S.label, S.id_col, bags=10, k=5, seed=SPLIT_SEED),
            "mlp": models.train_and_score(rows, feats, S.label, models.perceptron((5, 2), seed=1), S.id_col,
                                          standardize=True),
        }
        for model, df in scored.items():
            n, acc = models.held_out_accuracy(df, S.label)
            out.append((name, model, n, acc))
        rows.unpersist()
    return spark.createDataFrame(out, "feature_set string, model string, n bigint, accuracy double")


def tree_per_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree per division on the six features: (division, records, score)."""
    division = S.region[0]
    rows = model_rows(spark, data_dir, SIX, extra=[division])
    scores = grouped_trees.score_per_group(rows, [division], SIX, S.label, max_depth=DEFAULT_DEPTH)
    every = read_table(spark, data_dir, RAIL).select(clean_text(division).alias(division)).dropna().distinct()
    return every.join(broadcast_if_small(scores), division, "left").select(
        division, F.coalesce("records", F.lit(0)).alias("records"), "score")


def tree_per_subdivision(spark: SparkSession, data_dir: str, pairs: list[tuple[str, str]] | None = None,
                         min_rows: int = 700) -> DataFrame:
    """One tree per (division, subdivision) on size, weight, mgt, age; by
    default every pair with at least 700 prepared rows."""
    region = list(S.region)
    rows = model_rows(spark, data_dir, FOUR, extra=region)
    if pairs is None:
        enough = rows.groupBy(*region).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
        listed = broadcast_if_small(enough.select(*region))
    else:
        listed = F.broadcast(spark.createDataFrame(pairs, ", ".join(f"{c} string" for c in region)).distinct())
    scores = grouped_trees.score_per_group(rows.join(listed, region), region, FOUR, S.label, max_depth=DEFAULT_DEPTH)
    return listed.join(broadcast_if_small(scores), region, "left").select(
        *region, F.coalesce("records", F.lit(0)).alias("records"), "score")


def _shortlists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], DataFrame]:
    """The prepared rows, their types, and the shortlist of every test row."""
    rows = model_rows(spark, data_dir, FOUR)
    classes = sorted(r[0] for r in rows.select(S.label).distinct().collect())
    return rows, classes, list_labels(_train(rows), _test(rows), FOUR, S.label, classes, [S.id_col, S.label], max_depth=5)


def _type_accuracy(listed: DataFrame, classes: list[str]) -> DataFrame:
    """(defect_type, score): the share of rows that each type's yes-or-no tree gets right."""
    # A class is predicted for a row exactly when it is in the row's shortlist.
    aggs = [F.avg((F.array_contains("shortlist", F.lit(c)) == (F.col(S.label) == F.lit(c))).cast("double"))
            .alias(f"_s{i}") for i, c in enumerate(classes)]
    wide = listed.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias(S.label), F.col(f"_s{i}").alias("score"))
                        for i, c in enumerate(classes)])
    return wide.select(F.inline(entries))


def one_vs_rest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary tree per defect type, scored on the test rows: (defect_type, score)."""
    _, classes, listed = _shortlists(spark, data_dir)
    return _type_accuracy(listed, classes)


def shortlist_run(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Shortlists of the test rows, each type's held-out accuracy and the hit rate, written from one fit."""
    rows, classes, listed = _shortlists(spark, data_dir)
    listed = materialize(listed.select(
        S.id_col, S.label, "shortlist",
        F.coalesce(F.array_contains("shortlist", F.col(S.label)), F.lit(False)).alias("hit")), "shortlist-rows")
    rows.unpersist()
    return {"rows": listed} | materialize_all({
        "type_accuracy": _type_accuracy(listed, classes),
        "hit_rate": evaluation.shortlist_hit_rate(listed, S.label, "shortlist")}, "shortlist")


def defect_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's shortlist of types whose binary tree says yes, and whether it holds the true type."""
    return shortlist_run(spark, data_dir)["rows"]


def shortlist_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, those whose type is in their shortlist, and their share."""
    return shortlist_run(spark, data_dir)["hit_rate"]


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n test rows by defect_id, numbered, shortlist joined with ', '."""
    top = defect_shortlist(spark, data_dir).orderBy(S.id_col).limit(n)
    # The window numbers the n rows left after the limit.
    rank = F.row_number().over(Window.orderBy(S.id_col)).cast("int")
    return top.select(rank.alias("n"), S.id_col, S.label, F.array_join("shortlist", ", ").alias("shortlist_text"))


def score_histogram(spark: SparkSession, data_dir: str, positive: str = "TDD") -> DataFrame:
    """Ten-bin histogram of the TDD probability of a TDD-versus-rest tree on test rows."""
    rows = model_rows(spark, data_dir, FOUR)
    tree = models.fit_one_vs_rest(_train(rows), FOUR, S.label, [positive], max_depth=5)[positive]
    scored = tree.transform(_test(rows))
    p = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return evaluation.score_histogram(scored.select(p.alias("score")), "score", 10)


def grouped_rows(spark: SparkSession, data_dir: str, features: list[str] = THREE) -> DataFrame:
    """Prepared rows whose defect type has a super-class, with it as `defect_group`."""
    rows = model_rows(spark, data_dir, features)
    classes = read_table(spark, data_dir, DEFECT_CLASSES).select(
        F.col("defect_type").alias("_code"), "defect_group").dropna(subset=["defect_group"])
    return (rows.join(broadcast_if_small(classes), rows[S.label] == F.col("_code"), "inner")
            .drop("_code").cache())


def label_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree for the super-class T, B or W on size, mgt, age: (defect_id, defect_group, predicted_group)."""
    rows = grouped_rows(spark, data_dir)
    fitted = models.fit_classifier(_train(rows), THREE, "defect_group", models.decision_tree(DEFAULT_DEPTH))
    return fitted.predict(_test(rows), out="predicted_group", keep=[S.id_col, "defect_group"])


def tree_per_label_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inside each super-class, a fine-type tree: (defect_group, records, score)."""
    rows = grouped_rows(spark, data_dir)
    res = models.fit_per_group(rows, ["defect_group"], THREE, S.label, models.decision_tree(DEFAULT_DEPTH))
    return spark.createDataFrame([(r.key[0], r.records, r.score) for r in res],
                                 "defect_group string, records bigint, score double")


def hierarchical_predictions(rows: DataFrame, features: list[str]) -> DataFrame:
    """Group tree, then the fine tree of the predicted group, for the test rows of `grouped_rows`."""
    train, test = _train(rows), _test(rows)
    group_model = models.fit_classifier(train, features, "defect_group", models.decision_tree(DEFAULT_DEPTH))
    groups = group_model.labels
    fine = {g: models.fit_classifier(train.filter(F.col("defect_group") == g), features, S.label,
                                     models.decision_tree(DEFAULT_DEPTH)) for g in groups}
    keep = [S.id_col, S.label, "defect_group", *features]
    scored = group_model.predict(test, out="predicted_group", keep=keep)
    pick = F.lit(None).cast("string")
    for i, g in enumerate(groups):
        scored = fine[g].predict(scored, out=f"_fine{i}", keep=[*keep, "predicted_group",
                                                               *[f"_fine{j}" for j in range(i)]])
        pick = F.when(F.col("predicted_group") == F.lit(g), F.col(f"_fine{i}")).otherwise(pick)
    out = scored.select(S.id_col, S.label, "defect_group", "predicted_group", pick.alias("predicted_type"))
    return out.withColumn("correct", F.coalesce(F.col("predicted_type") == F.col(S.label), F.lit(False)))


def hierarchical_run(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The hierarchy's predictions, accuracy, confusion matrix of groups and first 20 test rows, all written."""
    rows = grouped_rows(spark, data_dir)
    pred = materialize(hierarchical_predictions(rows, THREE), "hierarchy-predictions")
    rows.unpersist()
    groups = sorted(r[0] for r in pred.select("defect_group").distinct().collect())
    first = pred.orderBy(S.id_col).limit(20)
    return {"predictions": pred} | materialize_all({
        "accuracy": evaluation.accuracy_and_error(pred, S.label, "predicted_type"),
        "group_confusion": evaluation.confusion_matrix(pred, "defect_group", "predicted_group", groups),
        "preview": first.select(F.row_number().over(Window.orderBy(S.id_col)).cast("int").alias("n"), "*"),
    }, "hierarchy")


def hierarchical_defect_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's predicted super-class and its predicted type within it."""
    return hierarchical_run(spark, data_dir)["predictions"]


def hierarchy_group_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows by true and predicted super-class, for every pair of super-classes."""
    groups = [r[0] for r in read_table(spark, data_dir, DEFECT_CLASSES).select("defect_group").dropna()
              .distinct().orderBy("defect_group").collect()]
    matrix = evaluation.confusion_matrix(label_group_classifier(spark, data_dir), "defect_group", "predicted_group", groups)
    return matrix.select(F.col("actual").alias("defect_group"), F.col("predicted").alias("predicted_group"), "n")


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save a fitted tree, load it back and score the test rows with both."""
    rows = model_rows(spark, data_dir, THREE)
    fitted = models.fit_classifier(_train(rows), THREE, S.label, models.decision_tree(DEFAULT_DEPTH))
    folder = path or scratch_path(spark, "tree-model")
    fitted.model.write().save(folder)
    loaded = models.FittedClassifier(PipelineModel.load(folder), fitted.labels, THREE)
    test = _test(rows).select(S.id_col, *THREE)
    before = fitted.predict(test, out="before", keep=[S.id_col, *THREE])
    both = loaded.predict(before, out="after", keep=[S.id_col, "before"])
    return both.select(S.id_col, "before", "after")


def tree_describe(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Readable split rules of the six-feature tree fitted on the train rows,
    one row per line, with feature positions replaced by their names."""
    rows = model_rows(spark, data_dir, SIX)
    fitted = models.fit_classifier(_train(rows), SIX, S.label, models.decision_tree(max_depth))
    text = models.describe_tree(fitted)
    return spark.createDataFrame(list(enumerate(text.splitlines())), "line int, rule string")


def accuracy_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per division of the majority-type-per-subdivision rule."""
    clean = cleaning.clean_table(read_table(spark, data_dir, RAIL).select(S.label, *S.region))
    clean = clean.filter(F.col(S.label).isNotNull())
    pred = evaluation.majority_by_group(clean, S.region[1], S.label)
    return evaluation.accuracy_and_error(pred, S.label, "prediction", by=[S.region[0]])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True by predicted counts of the majority rule over the listed codes (all but UNK)."""
    clean = cleaning.clean_table(read_table(spark, data_dir, RAIL).select(S.label, *S.region))
    clean = clean.filter(F.col(S.label).isNotNull())
    pred = evaluation.majority_by_group(clean, S.region[1], S.label)
    codes = [r[0] for r in read_table(spark, data_dir, DEFECT_CLASSES).select("defect_type")
             .filter(F.col("defect_type") != "UNK").orderBy("defect_type").collect()]
    return evaluation.confusion_matrix(pred, S.label, "prediction", codes)


# The columns that hold only numbers in the rail table, for clustering.
NUMERIC_COLUMNS = ["size", "milepost", "rolled_year", "weight", "mgt", "age", "cum_mgt"]


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 20, runs: int = 10) -> DataFrame:
    """Centres and sizes of the best of ten random-start runs on the complete vectors."""
    vectors = kmeans.complete_vectors(read_table(spark, data_dir, RAIL), list(RAIL_VECTOR))
    best = kmeans.best_run(kmeans.kmeans_runs(vectors, list(RAIL_VECTOR), k, max_iter, runs))
    return kmeans.centres_frame(spark, best)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 20,
                    runs: int = 10) -> dict[str, DataFrame]:
    """Best-of-ten clustering of the wholly numeric columns: per-row nearest
    centre, the kept centres, every run's cost, and the kept run's sums, all written."""
    vectors = kmeans.complete_vectors(read_table(spark, data_dir, RAIL), NUMERIC_COLUMNS, keep=[S.id_col]).cache()
    all_runs = kmeans.kmeans_runs(vectors, NUMERIC_COLUMNS, k, max_iter, runs)
    best = kmeans.best_run(all_runs)
    errors = materialize(kmeans.point_error(vectors, best.centres, NUMERIC_COLUMNS, S.id_col), "kmeans-assignments")
    vectors.unpersist()
    return {"assignments": errors} | materialize_all({
        "centres": kmeans.centres_frame(spark, best),
        "runs": spark.createDataFrame([(r.seed, r.cost, r.iterations) for r in all_runs],
                                      "seed int, cost double, iterations int"),
        "cost": kmeans.kmeans_cost(errors),
    }, "kmeans")


def kmeans_numeric_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_clusters(spark, data_dir)["assignments"]


def _regions_input(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_table(read_table(spark, data_dir, RAIL).select(S.label, *S.region))
    return clean.filter(F.col(S.label).isNotNull())


def region_chi2_distance(spark: SparkSession, data_dir: str, normalize: bool = True) -> DataFrame:
    """Chi-squared distance between the defect-type distributions of every pair of regions."""
    pairs = regions.region_chi2_distance(_regions_input(spark, data_dir), list(S.region), S.label, normalize)
    return pairs.select("division_a", "sub_division_a", "division_b", "sub_division_b", "distance")


def merge_similar_regions(spark: SparkSession, data_dir: str, threshold: float = REGION_THRESHOLD) -> DataFrame:
    """Each region with its group: chains of pairs within the threshold are merged."""
    groups, _ = merged_regions(_regions_input(spark, data_dir), threshold)
    return groups.select(*S.region, *[f"group_{k}" for k in S.region])


def merged_regions(rows: DataFrame, threshold: float = REGION_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The group of every region and the distance of every pair of regions, both written."""
    region = list(S.region)
    numbered = materialize(regions.number_regions(
        regions.region_distributions(rows, region, S.label, True), region), "regions")
    pairs = materialize(regions.region_pairs(numbered, region), "region-distances")
    return materialize(regions.merge_similar_regions(numbered, pairs, region, threshold), "region-groups"), pairs


def region_group_members(spark: SparkSession, data_dir: str, threshold: float = REGION_THRESHOLD) -> DataFrame:
    """Each group of merged regions with its members and the largest distance between any two."""
    rows = _regions_input(spark, data_dir).dropna(subset=list(S.region))
    return regions.group_members(*merged_regions(rows, threshold), list(S.region))


def division_similarity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the defect-type shares of all subdivisions of each division, in both orders."""
    region = list(S.region)
    rows = _regions_input(spark, data_dir).dropna(subset=region)
    shares = materialize(regions.region_distributions(rows, region, S.label, True), "regions")
    return regions.distances_within(shares, *region)


def region_similarity_groups(spark: SparkSession, data_dir: str, threshold: float = REGION_THRESHOLD) -> DataFrame:
    """Merge regions with close defect-type shares (of prepared rows), then
    one tree per merged group: (group_division, group_sub_division, regions,
    records, score). The distances and each region's group are written too."""
    region = list(S.region)
    rows = model_rows(spark, data_dir, FOUR, extra=region)
    groups, _ = merged_regions(rows, threshold)
    mapping = broadcast_if_small(groups.select(*region, "group_division", "group_sub_division"))
    tagged = rows.join(mapping, region, "inner")
    names = ["group_division", "group_sub_division"]
    scores = grouped_trees.score_per_group(tagged, names, FOUR, S.label, max_depth=DEFAULT_DEPTH)
    members = groups.groupBy(*names).agg(F.count(F.lit(1)).alias("regions"))
    return members.join(broadcast_if_small(scores), names, "left").select(*names, "regions", "records", "score")
