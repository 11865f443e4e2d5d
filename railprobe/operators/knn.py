"""Exact k-nearest-neighbour voting without a cross join.

MLlib has no k-NN classifier and pairing every test row with every train
row is quadratic, so the search is a grid join that stays exact:

1. Train rows are collapsed to distinct vectors. Each vector keeps only the
   entries (id, label, multiplicity) with the smallest ids whose total
   multiplicity reaches k, since no other entry of that vector can be among
   anyone's k nearest. The cut is done in two windowed stages, first per
   (vector, salt) and then per vector, so a vector shared by a third of all
   rows is split across tasks. Test rows are collapsed to distinct vectors
   too: the answer depends on the vector only.
2. With cell side s, every train vector within distance s of a test vector
   lies in the test vector's cell or a neighbouring one (3^d cells). The
   candidates are found by an equi-join on cell coordinates and only those
   within distance s are kept; a test vector is resolved when at least k
   of them remain, because then no unseen point can be closer.
3. Unresolved vectors go to the next round with s four times larger; when
   s covers the whole data range every train vector is a candidate, so the
   last round is exact by construction.

Ties in distance go to the smaller id; repeated records count separately
(their multiplicity). Several independent searches run together under a
`key` column (one per bag of a bagged ensemble).
"""

from __future__ import annotations

import hashlib
import itertools
import logging
import math
import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprobe.functions.hashing import poisson_count, unit_draw
from railprobe.session import checkpoint_root

log = logging.getLogger(__name__)

# Salt buckets for the first stage of the per-vector top-k cut.
SALT_BUCKETS = 64
# Growth of the cell side between rounds.
GROWTH = 2.0
# Expected train vectors per cell in the first round, as a multiple of k.
CELL_LOAD = 1.0


def _dims(d: int) -> list[str]:
    return [f"x{i}" for i in range(d)]


def collapse_train(train: DataFrame, k: int) -> DataFrame:
    """(key, x0.., entries): distinct train vectors with their k smallest-id
    entries, counting multiplicity. `train` has key, x0.., id, label, w."""
    xs = [c for c in train.columns if c.startswith("x") and c[1:].isdigit()]
    vec = ["key", *xs]
    # Copies of a record stay separate entries, so that all rows are shuffled only once.
    salted = train.withColumn("_salt", F.abs(F.xxhash64("id")) % SALT_BUCKETS)
    w1 = Window.partitionBy(*vec, "_salt").orderBy("id", "label").rowsBetween(Window.unboundedPreceding, 0)
    stage1 = (salted.withColumn("_cum", F.sum("w").over(w1))
              .filter(F.col("_cum") - F.col("w") < k).drop("_cum", "_salt"))
    # Each vector now has at most SALT_BUCKETS * k entries; every entry
    # weighs at least 1, so its k smallest ids always reach weight k.
    entries = F.collect_list(F.struct("id", "label", "w"))
    return stage1.groupBy(*vec).agg(F.slice(F.array_sort(entries), 1, k).alias("entries"))


def _lookup(values: dict, key: Column) -> Column:
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def nearest_votes(train: DataFrame, test: DataFrame, d: int, k: int) -> DataFrame:
    """Votes of the k nearest train rows for each distinct test vector.

    `train`: key, x0..x{d-1}, id, label, w (multiplicity, > 0).
    `test`: key, x0..x{d-1} (any multiplicity).
    Returns key, x0.., votes: array<struct<label, take>>, got (total votes).
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    xs = _dims(d)
    vec = ["key", *xs]
    started = time.perf_counter()
    train_vecs = collapse_train(train, k).checkpoint()
    test_vecs = test.select(*vec).distinct().checkpoint()
    log.info("collapsed to %d train and %d test vectors in %.1fs", train_vecs.count(), test_vecs.count(),
             time.perf_counter() - started)

    # Per key: the first cell side and the side that covers all data.
    both = train_vecs.select(*vec).unionByName(test_vecs.select(*vec))
    rng = both.groupBy("key").agg(*[F.min(x).alias(f"lo{i}") for i, x in enumerate(xs)],
                                  *[F.max(x).alias(f"hi{i}") for i, x in enumerate(xs)],
                                  *[F.percentile_approx(x, [0.05, 0.95]).alias(f"q{i}")
                                    for i, x in enumerate(xs)]).collect()
    n_train = {r["key"]: r["n"] for r in train_vecs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    first_side, full_side = {}, {}
    for r in rng:
        spans = [max(r[f"hi{i}"] - r[f"lo{i}"], 0.0) for i in range(d)]
        full = max(max(spans), 1e-9)
        n = max(n_train.get(r["key"], 1), 1)
        # The bulk of the data (5% to 95% in each dimension) sets the first
        # side, so outliers do not make the first cells too coarse.
        bulk = [max(r[f"q{i}"][1] - r[f"q{i}"][0], full * 1e-3) for i in range(d)]
        vol = math.prod(bulk)
        first = (vol * CELL_LOAD * k / n) ** (1.0 / d)
        first_side[r["key"]] = min(max(first, full * 1e-6), full)
        full_side[r["key"]] = full

    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=d)])
    unresolved = test_vecs
    results = []
    level = 0
    while True:
        side = {key: min(first_side[key] * GROWTH ** level, full_side[key]) for key in first_side}
        final = {key: side[key] >= full_side[key] for key in side}
        s = _lookup(side, F.col("key"))
        last = _lookup(final, F.col("key"))
        cells = [F.floor(F.col(x) / F.col("_s")).cast("long") for x in xs]
        t = (unresolved.withColumn("_s", s).withColumn("_final", last)
             .select(*vec, "_s", "_final", F.explode(offsets).alias("_o"), *[c.alias(f"_c{i}") for i, c in
                                                                             enumerate(cells)]))
        t = t.select(*vec, "_s", "_final", *[(F.col(f"_c{i}") + F.col("_o")[i]).alias(f"_n{i}") for i in range(d)])
        r = train_vecs.withColumn("_s", s).select(
            "key", *[F.col(x).alias(f"y{i}") for i, x in enumerate(xs)], "entries",
            *[F.floor(F.col(x) / F.col("_s")).cast("long").alias(f"_n{i}") for i, x in enumerate(xs)])
        cand = t.join(r, ["key", *[f"_n{i}" for i in range(d)]])
        dist = F.sqrt(sum((F.col(x) - F.col(f"y{i}")) * (F.col(x) - F.col(f"y{i}")) for i, x in enumerate(xs)))
        # Only candidates within the side can be among the k nearest of a
        # vector resolved this round; the rest wait for a wider round.
        cand = (cand.select(*vec, "_s", "_final", dist.alias("dist"), "entries")
                .filter(F.col("_final") | (F.col("dist") <= F.col("_s") * (1 - 1e-9)))
                .select(*vec, "dist", F.inline("entries")))
        w = Window.partitionBy(*vec).orderBy("dist", "id").rowsBetween(Window.unboundedPreceding, 0)
        kept = (cand.withColumn("_cum", F.sum("w").over(w))
                .filter(F.col("_cum") - F.col("w") < k)
                .withColumn("take", F.least(F.col("w"), F.lit(k) - (F.col("_cum") - F.col("w")))))
        per = kept.groupBy(*vec).agg(
            F.max("dist").alias("_kdist"), F.sum("take").alias("got"),
            F.collect_list(F.struct("label", "take")).alias("votes"))
        done = per.filter(last | ((F.col("got") >= k) & (F.col("_kdist") <= s * (1 - 1e-9))))
        started = time.perf_counter()
        done = done.select(*vec, "votes", "got").checkpoint()
        log.info("round %d: side %s, %d vectors resolved in %.1fs", level, side, done.count(),
                 time.perf_counter() - started)
        results.append(done)
        if all(final.values()):
            # Vectors with no train row under their key get no votes.
            rest = unresolved.join(done, vec, "left_anti").select(
                *vec, F.array().cast("array<struct<label:string,take:bigint>>").alias("votes"),
                F.lit(0).cast("bigint").alias("got"))
            results.append(rest)
            break
        unresolved = unresolved.join(done, vec, "left_anti").checkpoint()
        if unresolved.limit(1).count() == 0:
            break
        level += 1
    out = results[0]
    for extra in results[1:]:
        out = out.unionByName(extra)
    return out


def knn_classify(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str,
                 k: int = 5) -> DataFrame:
    """Exact k-nearest vote (Euclidean, unscaled) for each test row:
    id, label, prediction (ties in the vote to the smaller label)."""
    d = len(features)
    tr = train.select(F.lit(0).alias("key"), *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                      F.col(id_col).alias("id"), F.col(label).alias("label"), F.lit(1).cast("bigint").alias("w"))
    te = test.select(F.lit(0).alias("key"), *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                     F.col(id_col), F.col(label))
    votes = nearest_votes(tr, te.select("key", *_dims(d)), d, k)
    tally = (votes.select("key", *_dims(d), F.inline("votes"))
             .groupBy("key", *_dims(d), "label").agg(F.sum("take").alias("n")))
    pick = tally.groupBy("key", *_dims(d)).agg(
        F.min(F.struct((-F.col("n")).alias("nn"), F.col("label"))).alias("_best"))
    pick = pick.select("key", *_dims(d), F.col("_best.label").alias("prediction"))
    return te.join(pick, ["key", *_dims(d)], "left").select(id_col, label, "prediction")


def bag_features(features: list[str], bags: int, seed: int = 42) -> list[list[str]]:
    """For each bag, floor(d / 2) features drawn without replacement (at
    least one), chosen by hashing (seed, bag, feature)."""
    m = max(len(features) // 2, 1)
    out = []
    for b in range(bags):
        ranked = sorted(features, key=lambda f: hashlib.md5(f"{seed}:{b}:{f}".encode()).hexdigest())
        out.append([f for f in features if f in set(ranked[:m])])
    return out


def _bag_votes(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str,
               bags: int, k: int, seed: int, row_fraction: float) -> tuple[DataFrame, DataFrame]:
    """The test rows once per bag, and the share of each label among the neighbours of their vectors."""
    chosen = bag_features(features, bags, seed)
    d = len(chosen[0])
    xs = _dims(d)
    tr_parts, te_parts = [], []
    for b, feats in enumerate(chosen):
        draw = poisson_count(unit_draw(id_col, f"{seed}:bag{b}"), row_fraction)
        tr_parts.append(train.select(F.lit(b).alias("key"),
                                     *[F.col(f).cast("double").alias(x) for f, x in zip(feats, xs)],
                                     F.col(id_col).alias("id"), F.col(label).alias("label"),
                                     draw.cast("bigint").alias("w")).filter(F.col("w") > 0))
        te_parts.append(test.select(F.lit(b).alias("key"),
                                    *[F.col(f).cast("double").alias(x) for f, x in zip(feats, xs)],
                                    F.col(id_col), F.col(label)))
    tr = tr_parts[0]
    te = te_parts[0]
    for p in tr_parts[1:]:
        tr = tr.unionByName(p)
    for p in te_parts[1:]:
        te = te.unionByName(p)
    votes = nearest_votes(tr, te.select("key", *xs), d, k)
    shares = (votes.select("key", *xs, "got", F.inline("votes"))
              .groupBy("key", *xs, "label").agg((F.sum("take") / F.first("got")).alias("share")))
    return te, shares


def bagged_knn(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str,
               bags: int = 10, k: int = 5, seed: int = 42, row_fraction: float = 0.5) -> DataFrame:
    """Bagged k-nearest voters: each bag draws about `row_fraction` of the
    train rows with replacement (a Poisson count per row from the id hash)
    and half the features without; class shares of each bag's vote are
    averaged and the largest wins, ties to the smaller label."""
    te, shares = _bag_votes(train, test, features, label, id_col, bags, k, seed, row_fraction)
    return _average_votes(te, shares, [c for c in te.columns if c not in ("key", id_col, label)], id_col, label, bags)


def bagged_vote_share(train: DataFrame, test: DataFrame, features: list[str], label: str, id_col: str, positive: str,
                      bags: int = 10, k: int = 5, seed: int = 42, row_fraction: float = 0.5) -> DataFrame:
    """(id, score) for every test row: the mean share of `positive` in the votes of `bagged_knn`."""
    te, shares = _bag_votes(train, test, features, label, id_col, bags, k, seed, row_fraction)
    xs = [c for c in te.columns if c not in ("key", id_col, label)]
    for_it = shares.filter(F.col("label") == positive).select("key", *xs, "share")
    # Copies of a record share an id and a vector; dividing by their number leaves one score for each of them.
    found = te.join(for_it, ["key", *xs], "left").groupBy(id_col).agg(
        F.sum("share").alias("_sum"), F.count_if(F.col("key") == 0).alias("_copies"))
    score = F.round(F.coalesce("_sum", F.lit(0.0)) / F.col("_copies") / bags, 12)
    return found.select(id_col, F.explode(F.array_repeat(score, F.col("_copies").cast("int"))).alias("score"))


def _average_votes(te: DataFrame, shares: DataFrame, xs: list[str], id_col: str, label: str,
                   bags: int) -> DataFrame:
    sh = shares.withColumnRenamed("label", "_vote")
    joined = te.join(sh, ["key", *xs], "left")
    # One row per (test row, bag, voted label); copies of a record share an
    # id and a vector, so they are counted once here and restored below.
    # Dealt once by id, rows are in place for all three steps.
    per_label = (joined.filter(F.col("_vote").isNotNull()).select(id_col, "key", "_vote", "share").repartition(id_col)
                 .groupBy(id_col, "key", "_vote").agg(F.first("share").alias("share"))
                 .groupBy(id_col, "_vote").agg(F.round(F.sum("share") / bags, 12).alias("avg")))
    best = per_label.groupBy(id_col).agg(
        F.min(F.struct((-F.col("avg")).alias("na"), F.col("_vote"))).alias("_best"))
    rows = te.filter(F.col("key") == 0).select(id_col, label)
    return (rows.join(best.select(id_col, F.col("_best._vote").alias("prediction")), id_col, "left")
            .select(id_col, label, "prediction"))
