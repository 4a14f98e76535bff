"""Clustering and classification of the cleaned recordings.

Vectors are the standard features of the cleaned table (z-scores over all rows, see
``mining.standard_features``). Classifiers hold out every recording whose id is a
multiple of 4 as test rows and train on the rest; every row is used on one side.

Pairwise-distance jobs (silhouette, k-distance, nearest neighbours, DBSCAN) are exact
and run on the block-pair engine of ``factmine.operators.neighbours``. Model fits use
MLlib, whose estimators are distributed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factmine.operators.graph import connected_components
from factmine.operators.linkage import cut_clusters, merge_history
from factmine.operators.neighbours import (BLOCK_ROWS, core_forest, nearest, silhouette, silhouettes, smallest_label_within,
                                           within_radius_counts)
from factmine.operators.ordering import position_column
from factmine.plans.mining import (FEATURES, cleaned, encoded, feature_stats, recordings, standard_features,
                                   z_vector)
from factmine.session import ensure_checkpoint_dir, scratch_path

TEST_EVERY = 4
TREE_FEATURES = FEATURES + ["emotion_code", "sex_code"]
SEED = 42


def _is_test() -> F.Column:
    return F.col("rec_id") % TEST_EVERY == 0


def z_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return standard_features(spark, sf_dir).select("rec_id", "emotion", "target", "z")


# ---------------------------------------------------------------- cluster descriptions

def emotion_cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, share, centroid and within-group squared error of each emotion on the standard features.

    The squared error is size × the summed population variances, from one aggregate.
    """
    z = z_rows(spark, sf_dir)
    dims = len(FEATURES)
    per = z.groupBy("emotion").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(F.col("z")[i]) for i in range(dims)]).alias("centroid"),
        sum(F.var_pop(F.col("z")[i]) for i in range(dims)).alias("_v"))
    # One row per emotion, so the total over the grouped table is cheap.
    total = F.sum("size").over(Window.partitionBy())
    return per.select("emotion", "size", (F.col("size") / total).alias("share"), "centroid",
                      (F.col("_v") * F.col("size")).alias("sse"))


def emotion_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean silhouette of the emotion grouping per emotion and over all rows (emotion null)."""
    s = silhouette(z_rows(spark, sf_dir), "rec_id", "z", "emotion").cache()
    per = s.groupBy("emotion").agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette"))
    overall = s.agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette")).select(
        F.lit(None).cast("string").alias("emotion"), "size", "silhouette")
    return per.unionByName(overall)


def recordings_k_distance(spark: SparkSession, sf_dir: str, ks: tuple = (3, 5, 10)) -> DataFrame:
    """Distance from every recording to its k-th nearest other recording, ranked within k."""
    z = z_rows(spark, sf_dir)
    near = nearest(z, z, "rec_id", "rec_id", "z", max(ks), exclude_self=True).cache()
    out = None
    for k in ks:
        part = near.where(F.col("rank") == k).select(F.lit(k).alias("k"), "rec_id", "distance")
        part = position_column(part, ["distance", "rec_id"], "position", lead="distance")
        out = part if out is None else out.unionByName(part)
    return out.select("k", "rec_id", "position", "distance")


# ---------------------------------------------------------------- density clusters

def dbscan_settings(df: DataFrame, id_col: str, vec: str, settings: list[tuple[float, int]],
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(setting, id, cluster, kind): DBSCAN for each numbered pair of a radius and a least number of neighbours.

    A row is its own neighbour. Cores have at least that many rows within the radius; clusters are the connected
    components of cores within the radius, labelled by their smallest core id; a border row takes the smallest
    label among cores within the radius; the rest are noise (−1). All settings share each search for near rows.
    """
    radii = [eps for eps, _ in settings]
    ensure_checkpoint_dir(df.sparkSession)
    df = df.select(id_col, vec).checkpoint()
    counts = within_radius_counts(df, id_col, vec, radii, block_rows)
    core = F.array(*[F.col("neighbours")[s] >= least for s, (_, least) in enumerate(settings)])
    flagged = df.join(counts.select(id_col, core.alias("core")), id_col).checkpoint()
    cores = flagged.where(F.exists("core", lambda x: x))
    numbered = lambda row: F.struct("setting", F.col(row).alias("id"))  # a core of one setting
    nodes = cores.select(id_col, F.posexplode("core").alias("setting", "_is")).where("_is").select(numbered(id_col).alias("node_id"))
    edges = core_forest(cores, id_col, vec, radii, block_rows).select(numbered("src").alias("src"), numbered("dst").alias("dst"))
    edges = edges.checkpoint()  # the component search reads them several times
    found = connected_components(nodes, edges).select(
        "node_id.setting", F.col("node_id.id").alias(id_col), F.col("component.id").cast("long").alias("cluster")).checkpoint()
    labels = found.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("setting", "cluster"))).alias("_of"))  # one entry a setting
    labels = labels.select(id_col, F.array(*[F.try_element_at("_of", F.lit(s)) for s in range(len(settings))]).alias("labels"))
    others = flagged.where(F.exists("core", lambda x: ~x))
    border = smallest_label_within(others, cores.join(labels, id_col), id_col, vec, "labels", radii, block_rows)
    rest = others.select(id_col, F.posexplode("core").alias("setting", "_is")).where("not _is").join(
        border, ["setting", id_col], "left").select(
        "setting", id_col, F.coalesce("label", F.lit(-1)).cast("long").alias("cluster"),
        F.when(F.col("label").isNull(), "noise").otherwise("border").alias("kind"))
    return found.withColumn("kind", F.lit("core")).unionByName(rest)


def dbscan(df: DataFrame, id_col: str, vec: str, eps: float, min_samples: int,
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, cluster, kind): DBSCAN with one setting, see ``dbscan_settings``."""
    return dbscan_settings(df, id_col, vec, [(eps, min_samples)], block_rows).drop("setting")


def dbscan_recordings(spark: SparkSession, sf_dir: str, eps: float = 1.5, min_samples: int = 8) -> DataFrame:
    """Density clusters of the recordings on standard features (eps 1.5, 8 samples); noise is −1."""
    return dbscan(z_rows(spark, sf_dir), "rec_id", "z", eps, min_samples)


# ---------------------------------------------------------------- k-means

def kmeans_best(df: DataFrame, vec: str, k: int, starts: int = 10, seed: int = SEED, max_iter: int = 300):
    """The MLlib k-means model with the lowest training cost over ``starts`` seeded starts."""
    data = df.select(array_to_vector(vec).alias("_f")).cache()
    best = None
    for i in range(starts):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, featuresCol="_f").fit(data)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
    data.unpersist()
    return best


def kmeans_recordings(spark: SparkSession, sf_dir: str, k: int = 4, starts: int = 10) -> DataFrame:
    """Cluster of every recording by k-means on the standard features, best of several starts,
    with its squared distance to the centroid."""
    z = z_rows(spark, sf_dir)
    model = kmeans_best(z, "z", k, starts)
    centres = model.clusterCenters()
    centre = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    out = model.transform(z.withColumn("_f", array_to_vector("z"))).withColumnRenamed("prediction", "cluster")
    sq = F.aggregate(F.zip_with("z", F.element_at(centre, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    return out.select("rec_id", F.col("cluster").cast("int"), sq.alias("sq_distance"))


# Feature subsets compared by the elbow sweep.
SWEEP_SUBSETS = {
    "all": FEATURES,
    "no_spectral": [f for f in FEATURES if not f.startswith(("sc_", "stft_"))],
    "mfcc": [f for f in FEATURES if f.startswith("mfcc_")],
}


def kmeans_elbow_sweep(spark: SparkSession, sf_dir: str, ks: range = range(2, 21), starts: int = 1,
                       parallel: int = 8) -> DataFrame:
    """Within-cluster sum of squares for k = 2..20 on each feature subset.

    Every (subset, k) fit is its own Spark job; the fits are submitted from a few
    threads at once so the cluster runs them side by side on one cached input.
    """
    z = z_rows(spark, sf_dir).cache()
    subsets = {}
    for name, cols in SWEEP_SUBSETS.items():
        idx = [FEATURES.index(c) for c in cols]
        subsets[name] = z.select(array_to_vector(F.array(*[F.col("z")[i] for i in idx])).alias("_f")).cache()

    def fit(task):
        name, k = task
        best = min((KMeans(k=k, seed=SEED + i, maxIter=300, featuresCol="_f").fit(subsets[name]).summary.trainingCost
                    for i in range(starts)))
        return name, len(SWEEP_SUBSETS[name]), k, float(best)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(fit, [(name, k) for name in SWEEP_SUBSETS for k in ks]))
    for d in subsets.values():
        d.unpersist()
    z.unpersist()
    return spark.createDataFrame(rows, "subset string, features int, k int, sse double")


# ---------------------------------------------------------------- hierarchical

LINKAGES = ("single", "complete", "average", "ward")


def recordings_merge_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every merge of the recordings' hierarchical clustering for each linkage, down to one cluster.

    A cluster is named by its smallest recording id; the merged cluster keeps the name in ``left``.
    """
    z = z_rows(spark, sf_dir)
    parts = [merge_history(z, "rec_id", "z", linkage).select(F.lit(linkage).alias("linkage"), "*") for linkage in LINKAGES]
    return reduce(DataFrame.unionByName, parts)


def hierarchical_cluster_recordings(spark: SparkSession, sf_dir: str, k: int = 4, method: str = "ward",
                                    history_dir: str | None = None) -> DataFrame:
    """Agglomerative clusters of the recordings cut at k, each named by its smallest id; the merge history is written aside."""
    z, path = z_rows(spark, sf_dir), history_dir or scratch_path(spark, "linkage_history")
    merge_history(z, "rec_id", "z", method).write.mode("overwrite").parquet(path)
    return cut_clusters(z, "rec_id", spark.read.parquet(path), k).withColumn("method", F.lit(method))


# ---------------------------------------------------------------- classifiers

def split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encoded cleaned rows with the test flag."""
    return encoded(cleaned(recordings(spark, sf_dir))).withColumn("_test", _is_test())


def knn_classify_intensity(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Majority vote of the 5 nearest training recordings (z-scored on training rows)."""
    rows = split_rows(spark, sf_dir)
    stats = feature_stats(rows.where(~F.col("_test")), FEATURES)
    z = rows.select("rec_id", "target", "_test", z_vector(FEATURES, stats).alias("z"))
    train, test = z.where(~F.col("_test")), z.where(F.col("_test"))
    near = nearest(test, train, "rec_id", "rec_id", "z", k, carry=["target"])
    votes = near.groupBy("rec_id").agg(F.avg("target").alias("prob_strong"))
    return test.join(votes, "rec_id").select("rec_id", F.col("target").cast("int"),
                                             (F.col("prob_strong") > 0.5).cast("int").alias("predicted"),
                                             "prob_strong")


def gaussian_nb_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the 13 raw features; variances smoothed by 1e-9 × the largest one."""
    rows = split_rows(spark, sf_dir)
    train = rows.where(~F.col("_test"))
    per = train.groupBy("target").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                                      *[F.var_pop(c).alias(f"v_{c}") for c in FEATURES]).collect()
    eps = 1e-9 * max(train.agg(*[F.var_pop(c) for c in FEATURES]).first())
    total = sum(r.n for r in per)
    lp = {}
    for r in per:
        terms = [F.lit(float(np.log(r.n / total)))]
        for c in FEATURES:
            var = r[f"v_{c}"] + eps
            terms.append(F.lit(-0.5 * float(np.log(2 * np.pi * var))) - (F.col(c) - F.lit(r[f"m_{c}"])) ** 2
                         / F.lit(2 * var))
        lp[int(r.target)] = sum(terms[1:], terms[0])
    lp0, lp1 = lp.get(0, F.lit(float("-inf"))), lp.get(1, F.lit(float("-inf")))
    test = rows.where(F.col("_test")).select("rec_id", "target", lp0.alias("_l0"), lp1.alias("_l1"))
    return test.select("rec_id", F.col("target").cast("int"),
                       (F.col("_l1") > F.col("_l0")).cast("int").alias("predicted"),
                       (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("_l0") - F.col("_l1")))).alias("prob_strong"))


def _assembled(rows: DataFrame, cols: list[str]) -> DataFrame:
    return rows.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def decision_tree_intensity(spark: SparkSession, sf_dir: str, importance_dir: str | None = None) -> DataFrame:
    """Gini tree (depth ≤ 10, ≥ 5 training rows per leaf); leaf share of strong rows as probability.

    Impurity importances per feature are written aside.
    """
    rows = _assembled(split_rows(spark, sf_dir), TREE_FEATURES)
    model = DecisionTreeClassifier(labelCol="target", maxDepth=10, minInstancesPerNode=5, impurity="gini",
                                   seed=SEED).fit(rows.where(~F.col("_test")))
    imp = model.featureImportances.toArray().tolist()
    spark.createDataFrame(list(zip(TREE_FEATURES, map(float, imp))), "feature string, importance double").write.mode(
        "overwrite").parquet(importance_dir or scratch_path(spark, "tree_importance"))
    out = model.transform(rows.where(F.col("_test")))
    prob = vector_to_array("probability")[1]
    return out.select("rec_id", F.col("target").cast("int"), (prob > 0.5).cast("int").alias("predicted"),
                      prob.alias("prob_strong"))


def linear_classifier_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logistic regression (probability of strong) and linear SVM (signed margin) on z-scored features."""
    rows = split_rows(spark, sf_dir)
    stats = feature_stats(rows.where(~F.col("_test")), FEATURES)
    data = rows.select("rec_id", F.col("target").cast("double").alias("label"), "_test",
                       array_to_vector(z_vector(FEATURES, stats)).alias("features")).cache()
    train, test = data.where(~F.col("_test")), data.where(F.col("_test"))
    logit = LogisticRegression(maxIter=100).fit(train).transform(test)
    p = vector_to_array("probability")[1]
    a = logit.select(F.lit("logistic").alias("kind"), "rec_id", F.col("label").cast("int").alias("target"),
                     p.alias("score"), (p > 0.5).cast("int").alias("predicted"))
    svm = LinearSVC(maxIter=100).fit(train).transform(test)
    margin = vector_to_array("rawPrediction")[1]
    b = svm.select(F.lit("svm").alias("kind"), "rec_id", F.col("label").cast("int").alias("target"),
                   margin.alias("score"), (margin > 0).cast("int").alias("predicted"))
    return a.unionByName(b)


def tree_ensemble_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Random forest (100 trees) and gradient-boosted trees (50 rounds) on the tree features."""
    rows = _assembled(split_rows(spark, sf_dir), TREE_FEATURES).cache()
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    out = None
    for kind, est in (("forest", RandomForestClassifier(labelCol="target", numTrees=100, seed=SEED)),
                      ("boosted", GBTClassifier(labelCol="target", maxIter=50, seed=SEED))):
        pred = est.fit(train).transform(test)
        prob = vector_to_array("probability")[1]
        part = pred.select(F.lit(kind).alias("kind"), "rec_id", F.col("target").cast("int"), prob.alias("prob_strong"),
                           (prob > 0.5).cast("int").alias("predicted"))
        out = part if out is None else out.unionByName(part)
    return out


def dbscan_sweep(df: DataFrame, id_col: str, vec: str, eps_values: list[float], min_values: list[int],
                 label: str | None = None) -> DataFrame:
    """(eps, min_samples, clusters, noise, silhouette) for every parameter pair.

    The silhouette counts noise as one more group, as the usual score does. All pairs share
    one search for near rows, and one pass over all distances for their exact silhouettes.
    """
    settings = [(float(eps), int(least)) for eps in eps_values for least in min_values]
    ensure_checkpoint_dir(df.sparkSession)
    labels = dbscan_settings(df, id_col, vec, settings).checkpoint()
    stats = {r.setting: r for r in labels.groupBy("setting").agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("clusters"),
        F.count_if(F.col("cluster") < 0).alias("noise")).collect()}
    found = [(stats[s].clusters, stats[s].noise) if s in stats else (0, 0) for s in range(len(settings))]
    scored = [s for s, (clusters, noise) in enumerate(found) if clusters and clusters + (noise > 0) >= 2]
    scores = {}
    if scored:
        number = F.row_number().over(Window.partitionBy("setting").orderBy("cluster")) - 1  # of the few clusters of a setting
        codes = labels.where(F.col("setting").isin(scored)).select("setting", "cluster").distinct().withColumn("code", number)
        codes = labels.join(codes, ["setting", "cluster"]).groupBy(id_col).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("setting", "code"))), lambda x: x["code"]).alias("codes"))  # one a setting
        per = silhouettes(df.select(id_col, vec).join(codes, id_col).checkpoint(), id_col, vec, "codes",
                          [found[s][0] + (found[s][1] > 0) for s in scored])
        scores = dict(zip(scored, per.agg(*[F.avg(F.col("scores")[i]) for i in range(len(scored))]).first()))
    rows = [(*setting, *found[s], scores.get(s)) for s, setting in enumerate(settings)]
    return df.sparkSession.createDataFrame(
        rows, "eps double, min_samples int, clusters int, noise bigint, silhouette double")


def dbscan_sweep_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster and noise counts and silhouette of DBSCAN on the standard features for radii
    1.0–3.0 and 4, 8 or 16 samples, to choose the density parameters."""
    z = z_rows(spark, sf_dir).cache()
    return dbscan_sweep(z, "rec_id", "z", [1.0, 1.5, 2.0, 3.0], [4, 8, 16])
