"""Corpus operators on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from railprobe.llm import (
    decontamination,
    interpolated_lm,
    language_id,
    mixing,
    nearest_neighbours,
    quality,
    sharding,
    simhash_dedup,
    token_files,
    toxicity,
)
from railprobe.llm.training_texts import training_texts
from railprobe.session import materialize, scratch_path

PHRASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
# The last columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, fp long, weight double, size int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 1, 2.0, 3) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    words = [f"w{i}" for i in range(400)]
    draw = np.random.default_rng(1)
    plain = [" ".join(draw.choice(words, 40)) for _ in range(12)]
    odd = [None, "", " \n\t", "...", "x", "Über straße, ÉTÉ 3.5", "long " * 20_000, plain[0], plain[0].upper(),
           f"Before, {PHRASE.upper()}! after", PHRASE.replace("zeta", "zeta stray"),
           "İ. Çelik, \u0958. e\u0301. !. a\tb"]  # normalising takes some of these letters apart
    rows = [(i, t, ["a", "b", None][i % 3], ["s", "t", None][i % 3]) for i, t in enumerate(plain + odd)]
    return table(spark, rows).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    n = max(1, len(words) - 2) if words else 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def test_near_duplicates_match_all_pairs(docs, none):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    want = {i: slow_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fp % (1 << 64) for i, r in found.items()} == want
    group = {i: i for i in want}
    for _ in want:
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 3) for i in want}
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash_dedup.near_duplicates(none).count() == 0


def test_linked_fingerprints_loses_no_pair(spark):
    draw = np.random.default_rng(5)
    base = [int(x) for x in draw.integers(-(1 << 63), 1 << 63, 40)]
    near = [b ^ sum(1 << int(k) for k in draw.choice(63, 1 + i % 4, replace=False)) for i, b in enumerate(base)]
    every = sorted({*base, *near, 0, -1})
    want = {(a, b) for a in every for b in every if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    found = simhash_dedup.linked_fingerprints(spark.createDataFrame([(x,) for x in every], "fp long"))
    assert {tuple(r) for r in found.collect()} == want and len(want) >= 30


def test_contamination(spark, docs, none):
    items = spark.createDataFrame([("long", PHRASE), ("long", PHRASE), ("short", "W1 w1"), ("no words", "?!"),
                                   ("null", None), (None, "x")], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items, window=10, slop=1).collect()}
    assert len(found) == docs.count()
    assert (found[21].n_words, found[21].n_hit, found[21].item_ids) == (13, 11, ["long"])
    assert (found[22].n_hit, found[22].item_ids, found[22].n_near_items) == (0, [], 1)
    assert (found[12].n_words, found[12].n_hit) == (0, 0)
    assert (found[16].n_hit, found[16].item_ids) == (1, [])
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_shards_are_even_and_positions_have_no_gap(spark, docs, none):
    path = scratch_path(spark, "slot-map")
    many = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).filter("doc_id != 18").withColumn(
        "doc_id", F.col("doc_id") * 100 + F.col("copy"))
    rows = sharding.shard_records(many, path, shards=4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == many.count() and sizes.max() - sizes.min() <= rows["size"].max()
    assert all(sorted(g.position) == list(range(len(g))) for _, g in rows.groupby("shard"))
    before = sharding.read_map(spark, path, 1)
    after = sharding.rebalance(before, sharding.slot_sizes(sharding.slot_records(many)), 5)
    assert all(b == a or a == 4 or b != a for a, b in zip(after, before)) and 4 in after
    assert sharding.shard_records(none, scratch_path(spark, "slot-map")).count() == 0


def test_mix_keeps_all_and_repeats_small_sources(spark, none):
    rows = [(i, "one two three", None, "big" if i < 800 else "small" if i < 900 else None) for i in range(1000)]
    mixed = mixing.mix(table(spark, rows), max_repetitions=2.0)
    reads = {r.source: (r.documents, r.reads) for r in mixed.groupBy("source").agg(
        F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("reads")).collect()}
    assert reads["big"] == (800, 800) and reads["small"][0] == 100
    assert 195 <= reads["small"][1] <= 200 and 195 <= reads[None][1] <= 200
    assert mixed.filter("place < 0 OR place >= 1").count() == 0
    assert mixing.mix(none).count() == 0


def test_every_part_of_the_run_has_the_mix(spark):
    rows = [(i, "one two three", None, "big" if i < 4000 else "small") for i in range(6000)]
    mixed = mixing.mix(table(spark, rows), max_repetitions=1.5)
    parts = mixed.groupBy(F.floor(F.col("place") * 4).alias("part")).agg(
        F.avg((F.col("source") == "small").cast("double")).alias("small")).collect()
    whole = mixed.filter("source = 'small'").count() / mixed.count()
    assert len(parts) == 4 and all(abs(r.small - whole) < 0.03 for r in parts)


def test_order_of_a_mix_is_found_again(spark, docs, none):
    many = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(40)))).withColumn(
        "doc_id", F.col("copy") * 100 + F.col("doc_id")).withColumn(
        "source", F.when(F.col("copy") < 30, "big").when(F.col("copy") < 35, "small"))
    mixed = mixing.mix(many.filter("doc_id % 100 != 18"), max_repetitions=2.0).cache()
    places = {}
    for frame in (mixed, mixing.in_order_again(mixed.select(docs.columns))):
        for r in frame.select("doc_id", "place").orderBy("doc_id", "place").collect():
            places.setdefault(r.doc_id, []).append(r.place)
    assert sum(map(len, places.values())) == 2 * mixed.count()
    assert max(map(len, places.values())) == 4
    for own in places.values():
        half = len(own) // 2
        assert own[:half] == pytest.approx(own[half:], abs=0.1)
    assert mixing.in_order_again(none).count() == 0


def test_token_count_of_odd_texts(spark):
    texts = spark.createDataFrame([(0, None), (1, ""), (2, " \n"), (3, "\na b"), (4, "a  b\tc \n")], "id int, text string")
    counts = dict(texts.select("id", mixing.token_count(F.col("text"))).collect())
    assert counts == {0: 1, 1: 1, 2: 1, 3: 3, 4: 4}


def test_mix_meets_an_entropy(spark):
    sized = spark.createDataFrame([("a", 700), ("b", 200), ("c", 100)], "source string, n_tokens long")
    weights = [r.weight for r in mixing.mixing_weights(sized, entropy=1.0).collect()]
    assert sum(weights) == pytest.approx(1) and -sum(w * np.log(w) for w in weights) == pytest.approx(1.0, abs=1e-4)


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_token_files_round_trip(spark, docs, none, unit):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    repeated = docs.unionByName(docs.filter("doc_id = 3")).unionByName(
        table(spark, [(None, "no id", None, None), ((1 << 60) + 1, "a large id", None, None)]))
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(repeated, path, file, unit=unit)
    found = token_files.read_token_files(path, spark).orderBy("doc_id", "start").collect()
    tokenizer, at = Tokenizer.from_file(file), 0
    for row, r in zip(repeated.orderBy("doc_id").collect(), found, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(r) == (row.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(none, path, file, unit=unit)
    assert token_files.read_token_files(path, spark).count() == 0


def test_texts_are_packed_a_few_at_a_time():
    texts, made = pa.array(["a", None, "bc"] * 1000), []
    parts = token_files.packed_in_parts(texts, lambda text: made.append(text) or np.array([len(text), 7], "<u4").tobytes(), 2)
    first = next(parts)
    assert len(first) == len(made) == token_files.TEXTS_AT_ONCE
    packed = [*first.to_pylist(), *(value for part in parts for value in part.to_pylist())]
    assert [np.frombuffer(token_files.unpacked(p), "<u4").tolist() for p in packed] == [[1, 7], [0, 7], [2, 7]] * 1000


def test_language_model_counts_and_probabilities(docs, none):
    training = F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in interpolated_lm.score_texts(docs, training).collect()}
    words = {r.doc_id: [*"".join(c.lower() if c.isascii() else c for c in r.text or "").split(), None]
             for r in docs.collect()}
    known: dict = {}
    for i, own in words.items():
        for w in own if i % 5 != 1 else []:
            known[w] = known.get(w, 0) + 1
    n, v = sum(known.values()), len(known)
    for i, own in words.items():
        base = sum(np.log10((known.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert interpolated_lm.score_texts(none, training).count() == 0


def test_language_model_learns_from_every_training_text(docs):
    training = F.col("doc_id") % 5 != 1
    one, many = ({r.doc_id: r.score for r in interpolated_lm.score_texts(d, training).collect()}
                 for d in (docs.coalesce(1), docs.repartition(12, "doc_id")))
    assert many == pytest.approx(one)


def test_language_of_odd_texts(spark, none):
    rows = [(i, "der und die straße über " * 3 if i % 2 else "les étés où ça va ", "de" if i % 2 else "fr", "s")
            for i in range(40)]
    docs = table(spark, rows)
    model = language_id.fit_languages(docs)
    odd = table(spark, [(1, None, None, None), (2, "12 !?", None, None), (3, "die und der", None, None),
                        (4, "ça va", None, None), (5, "", None, None)])
    found = odd.select("doc_id", language_id.language(odd, model).alias("f")).select("doc_id", "f.*").collect()
    assert {r.doc_id: r.lang for r in found} == {1: "und", 2: "und", 3: "de", 4: "fr", 5: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    unknown = language_id.fit_languages(none)
    assert {r[0] for r in odd.select(language_id.language(odd, unknown)["lang"]).collect()} == {"und"}


def test_pipeline_keeps_short_and_unusual_texts(spark):
    rows = [(i, "der und die straße über " * 3 if i % 2 else "les étés où ça va ", "de" if i % 2 else "fr", "s")
            for i in range(40)]
    odd = [(100, "A.", None, None), (101, "QUICK FOXES JUMP", None, None), (102, "12 !?", None, None),
           (103, None, None, None)]
    kept = corpus_pipeline.recognised_language(spark, table(spark, rows + odd), "")
    assert {r.doc_id for r in kept.collect()} == {*range(40), 100, 101}


def test_pipeline_stages_keep_the_columns_of_documents(spark, docs, tmp_path):
    spark.createDataFrame([("long", PHRASE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == docs.columns
    kept = left.collect()
    assert all(r == rows[r.doc_id] for r in kept)
    ids = {r.doc_id for r in kept}
    assert ids >= set(range(12)) and not ids & {12, 13, 14, 15, 19, 20, 21}
    found = corpus_pipeline.as_token_files(spark, left, "").orderBy("start").collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in kept)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]


def test_languages_and_classes_of_long_texts_are_learned(spark):
    long = "der und die straße über " * 20_000
    rows = [(i, long + str(i) if i < 3 else "les étés où ça va ", "de" if i < 3 else "fr") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = training_texts(docs.union(docs), "lang", per_class=10, class_bytes=1 << 20)
    assert sample["label"].value_counts().to_dict() == {"fr": 10, "de": 2}
    assert training_texts(docs, "lang", per_class=10, class_bytes=100)["label"].value_counts()["de"] == 1
    model = language_id.fit_languages(docs)
    short = docs.limit(1).withColumn("text", F.lit("die straße"))
    assert short.select(language_id.language(short, model)["lang"]).first()[0] == "de"


def test_quality_is_learned_from_words_alone(spark):
    draw = np.random.default_rng(8)
    # Made-up words of equal shape: only their letters tell good from poor texts.
    rows = [(i, " ".join(f"{'abcd'[d % 4]}{'mnop' if i % 2 else 'wxyz'}" for d in draw.integers(0, 4, 30)), i % 2)
            for i in range(200)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    graded = rated.select("grade", quality.quality(rated, quality.fit_quality(rated, "grade"), 1)["tail_probability"])
    assert np.mean([(p >= 0.5) == bool(g) for g, p in graded.collect()]) > 0.97
    long = "word Word 12, " * 200_000
    whole, part = quality.pieces(long), quality.pieces("word Word 12, " * 100)
    assert (whole[1] ** 2).sum() == pytest.approx(1) and set(part[0]) >= set(whole[0])


def test_toxicity_and_quality_are_learned(spark, none):
    draw = np.random.default_rng(3)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(400):
        text = " ".join(draw.choice(words, 30))
        # Made-up markers: "vile" is toxic, capitals are poor text.
        rows.append((i, f"{text} vile" if i % 4 == 0 else text.upper() if i % 4 == 1 else text, i % 4 == 0, i % 4 != 1))
    labelled = spark.createDataFrame([(i, t, int(a), int(b) * (1 + i % 2)) for i, t, a, b in rows],
                                     "doc_id long, text string, toxic int, grade int")
    odd = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    docs = labelled.select("doc_id", "text").unionByName(odd)
    model = toxicity.fit_toxicity(labelled)
    scores = dict(docs.select("doc_id", toxicity.toxicity(docs, model)).collect())
    assert np.mean([(scores[i] >= 0.5) == a for i, _, a, _ in rows]) > 0.97 and 0 <= scores[-1] == scores[-2] < 0.5
    graded = docs.select("doc_id", quality.quality(docs, quality.fit_quality(labelled, "grade"), 1).alias("q")).collect()
    tail = {r.doc_id: r.q.tail_probability for r in graded}
    assert np.mean([(tail[i] >= 0.5) == b for i, _, _, b in rows]) > 0.97
    assert all(0 <= r.q.expected_grade <= 2 for r in graded)
    nothing = labelled.limit(0)
    assert docs.select(toxicity.toxicity(docs, toxicity.fit_toxicity(nothing))).count() == docs.count()
    assert docs.select(quality.quality(docs, quality.fit_quality(nothing, "grade"), 1).alias("q")).filter(
        "q.expected_grade IS NOT NULL").count() == 0


def test_nearest_neighbours_recall(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(600, 8)) * draw.uniform(0.5, 2, size=(600, 1))
    x[300:500] = x[300]  # one very common vector
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 600, 20)) and all(len(f) == 20 for f in found.values())
    met = 0
    for q, near in found.items():
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -np.round(score, 9))) if i != q][:20]
        met += len({i for i, _ in near} & set(best))
        assert np.allclose([s for _, s in near], [score[i] for i, _ in near])
    assert met / (20 * len(found)) >= 0.9
    assert nearest_neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_nearest_neighbours_fill_every_result(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(2030, 8))
    x[30:] = x[30]  # nearly all queries find their copies in one leaf; the others lie in small ones
    vectors = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(vectors, F.col("vec_id") < 2030, k=20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(2030), 20)


def test_nearest_neighbours_of_a_deeper_tree(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "LEAF_ROWS", 20)
    draw = np.random.default_rng(7)
    x = draw.normal(size=(60, 6))[draw.integers(0, 60, 4000)] + 0.2 * draw.normal(size=(4000, 6))
    short = draw.normal(size=(30, 3))  # vectors of another length are searched among themselves
    vectors = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate([*x, *short])],
                                    "vec_id long, embedding array<double>")
    assert nearest_neighbours.levels_for(1000) == 2 and nearest_neighbours.levels_for(4000) == 3
    found: dict = {}
    # More queries than calibration uses, so that most were not seen by it.
    for r in nearest_neighbours.nearest(vectors, F.col("vec_id") % 5 == 0, k=10, calibration_queries=100).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(range(0, 4030, 5))
    met = 0
    for q, near in found.items():
        own, first = (x, 0) if q < 4000 else (short, 4000)
        score = own @ own[q - first]
        score[q - first] = -np.inf
        best = {int(i) + first for i in np.argsort(-score)[:10]}
        assert all((i < 4000) == (q < 4000) for i in near)
        met += len(near & best)
    assert met / (10 * len(found)) >= 0.9
