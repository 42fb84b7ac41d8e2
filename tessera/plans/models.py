"""Clustering, topic and mixture models of the labelled corpus, and exports for plotting.

Features are the 20 unnormalized TF-IDF weights of each labelled article (IDF
fitted on the labelled corpus, articles without words as zero vectors). Model
fits may vary with seed and partitioning; everything reported from a fit is
exact given that fit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tessera.functions.text import DEFAULT_NUM_FEATURES, without_stop_words, words
from tessera.operators import clustering as cl
from tessera.operators import tfidf as tf_ops
from tessera.operators.neighbour_map import neighbour_map
from tessera.plans.corpus import labelled_articles, unlabelled_articles
from tessera.plans.features import labelled_terms, labelled_weights
from tessera.session import cut_lineage, work_path
from tessera.sources.jsonlines import write_csv
from tessera.sources.tables import read_table

CENTRE_SCHEMA = StructType(
    [
        StructField("cluster", IntegerType()),
        StructField("centre", ArrayType(DoubleType())),
    ]
)


def model_input(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(id, label, weights, features)`` in a fixed partitioning and order, so fits repeat.

    The table (one short vector per article) is materialized once in the shared
    checkpoint folder: iterative fitters pass over it many times, and online LDA
    does not cache its input, so the text pipeline would otherwise rerun per pass.
    """
    return cut_lineage(cl.with_vector(cl.fixed_order(labelled_weights(spark, data_dir, num_features))))


def fitted_kmeans(spark: SparkSession, data_dir: str, k: int = 3):
    """``(input, centres)`` of the k-means fit on the labelled corpus."""
    df = model_input(spark, data_dir)
    model = cl.fit_kmeans(df, k=k)
    return df, cl.centres_of(model)


def kmeans_centres(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(cluster, centre, size)``: fitted centres and how many articles each is nearest to."""
    df, centres = fitted_kmeans(spark, data_dir, k)
    sizes = cl.assign(df, centres).groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], CENTRE_SCHEMA)
    return rows.join(sizes, "cluster", "left").select(
        "cluster", "centre", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")
    )


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(id, label, prediction)``: nearest fitted centre of each labelled article."""
    df, centres = fitted_kmeans(spark, data_dir, k)
    return cl.assign(df, centres).select("id", "label", "prediction")


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(cost)``: within-cluster sum of squared distances to the nearest centre."""
    df, centres = fitted_kmeans(spark, data_dir, k)
    return cl.assign(df, centres).agg(F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"))


def kmeans_label_agreement(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(label, prediction, articles)``: source labels cross-counted against clusters."""
    return (
        kmeans_assign(spark, data_dir, k)
        .groupBy("label", "prediction")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def kmeans_silhouette(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(silhouette)``: mean silhouette of the clustering, squared Euclidean distance."""
    df, centres = fitted_kmeans(spark, data_dir, k)
    return cl.silhouette(cl.assign(df, centres), k, DEFAULT_NUM_FEATURES)


def prediction_wide_features(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(id, w0..w19, prediction)``: wide weights with the k-means cluster in place of the label."""
    df, centres = fitted_kmeans(spark, data_dir, k)
    return cl.assign(df, centres).select(
        "id", *tf_ops.wide_columns(F.col("weights"), DEFAULT_NUM_FEATURES), "prediction"
    )


def fitted_lda(spark: SparkSession, data_dir: str, k: int = 3):
    df = model_input(spark, data_dir)
    return df, cl.fit_lda(df, k=k)


def lda_bounds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(log_likelihood, log_perplexity)`` of a three-topic online LDA fit on TF-IDF weights."""
    df, model = fitted_lda(spark, data_dir, k)
    ll = float(model.logLikelihood(df))
    lp = float(model.logPerplexity(df))
    return spark.createDataFrame([(ll, lp)], "log_likelihood double, log_perplexity double")


def lda_topics(spark: SparkSession, data_dir: str, k: int = 3, terms: int = 3) -> DataFrame:
    """``(topic, rank, bucket, weight)``: the heaviest hash buckets of each topic."""
    _, model = fitted_lda(spark, data_dir, k)
    topics = model.describeTopics(terms)
    return topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("p", "t"),
    ).select(
        "topic",
        (F.col("p") + 1).cast("int").alias("rank"),
        F.col("t.termIndices").cast("int").alias("bucket"),
        F.col("t.termWeights").alias("weight"),
    )


def lda_document_topics(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(id, topic, probability)``: each labelled article's inferred topic mixture."""
    df, model = fitted_lda(spark, data_dir, k)
    mixed = model.transform(df).select("id", vector_to_array("topicDistribution").alias("mix"))
    return mixed.select("id", F.posexplode("mix").alias("topic", "probability")).select(
        "id", F.col("topic").cast("int").alias("topic"), "probability"
    )


def gmm_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """``(component, weight, mean, cov)`` of a full-covariance Gaussian mixture fit."""
    df = model_input(spark, data_dir)
    model = cl.fit_gmm(df, k=k)
    weights = [float(w) for w in model.weights]
    rows = []
    for i, r in enumerate(model.gaussiansDF.collect()):
        cov = r["cov"].toArray()
        rows.append((i, weights[i], [float(v) for v in r["mean"]], [[float(v) for v in row] for row in cov]))
    schema = "component int, weight double, mean array<double>, cov array<array<double>>"
    return spark.createDataFrame(rows, schema)


def projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, label, x, y)``: coordinates on the two leading principal axes of the weights."""
    df = model_input(spark, data_dir)
    model = cl.fit_pca(df, 2)
    return cl.project(df, model).select("id", "label", "x", "y")


def article_map(spark: SparkSession, data_dir: str, perplexity: float = 30.0) -> DataFrame:
    """``(id, label, x, y)``: a map of the labelled articles on which similar articles lie close together.

    Unlike :func:`projection_2d` it keeps neighbours together and gives up the distances between
    far articles. ``perplexity`` is about the number of neighbours an article should stay close to.
    """
    return neighbour_map(cut_lineage(labelled_weights(spark, data_dir)), perplexity)


def most_probable(chances: Column) -> Column:
    """Index of the largest entry of an array, the smallest of equals."""
    return (F.array_position(chances, F.array_max(chances)) - 1).cast("int")


def adjusted_rand(grouped: DataFrame) -> DataFrame:
    """``(model, adjusted_rand)`` from ``(model, label, group)`` rows: agreement beyond chance, 1 at best.

    Pairs of articles are counted from the sizes of labels, groups and their overlaps.
    """
    pairs = F.col("n") * (F.col("n") - 1) / 2
    cells = grouped.groupBy("model", "label", "group").agg(F.count(F.lit(1)).cast("double").alias("n"))
    by = {
        name: cells.groupBy("model", *keys).agg(F.sum("n").alias("n")).groupBy("model").agg(F.sum(pairs).alias(name))
        for name, keys in {"both": ["label", "group"], "labels": ["label"], "groups": ["group"], "all": []}.items()
    }
    sums = by["both"].join(by["labels"], "model").join(by["groups"], "model").join(by["all"], "model")
    chance = F.when(F.col("all") > 0, F.col("labels") * F.col("groups") / F.col("all")).otherwise(0.0)
    room = (F.col("labels") + F.col("groups")) / 2 - chance
    return sums.select("model", F.when(room == 0, 1.0).otherwise((F.col("both") - chance) / room).alias("adjusted_rand"))


def compare_clusterings(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """``(model, articles, sizes, adjusted_rand)``: how well k-means, LDA and a Gaussian mixture recover the sources.

    Every article's label and its group under each model are written to ``out_dir`` first.
    """
    out_dir = out_dir or work_path(spark, "clusterings")
    df = model_input(spark, data_dir)
    by_centre = cl.assign(df, cl.centres_of(cl.fit_kmeans(df, k=k))).select("id", "label", F.col("prediction").alias("group"))
    by_topic = cl.fit_lda(df, k=k).transform(df).select("id", "label", most_probable(vector_to_array("topicDistribution")).alias("group"))
    by_component = cl.fit_gmm(df, k=k).transform(df).select("id", "label", most_probable(vector_to_array("probability")).alias("group"))
    for name, groups in [("kmeans", by_centre), ("lda", by_topic), ("gmm", by_component)]:
        groups.write.parquet(os.path.join(out_dir, f"model={name}"))
    grouped = spark.read.parquet(out_dir)
    sizes = F.array(*[F.count_if(F.col("group") == i) for i in range(k)])
    summary = grouped.groupBy("model").agg(F.count(F.lit(1)).alias("articles"), sizes.alias("sizes"))
    return summary.join(adjusted_rand(grouped), "model")


def save_clustering(spark: SparkSession, data_dir: str, model_dir: str, k: int = 3) -> None:
    """Write the IDF weights and k-means centres fitted on the labelled corpus to ``model_dir``."""
    tf_ops.idf_table(labelled_terms(spark, data_dir)).write.parquet(os.path.join(model_dir, "idf"))
    _, centres = fitted_kmeans(spark, data_dir, k)
    spark.createDataFrame(list(enumerate(centres)), CENTRE_SCHEMA).write.parquet(os.path.join(model_dir, "centres"))


def assign_to_saved(articles: DataFrame, model_dir: str) -> DataFrame:
    """``(id, prediction, distances)``: distance of each article to every saved centre, and the nearest one.

    Rows with the same id are copies. The saved weights are used as they are.
    """
    spark = articles.sparkSession
    centres = [r["centre"] for r in spark.read.parquet(os.path.join(model_dir, "centres")).orderBy("cluster").collect()]
    features = tf_ops.dense_weights(tf_ops.article_terms(articles), spark.read.parquet(os.path.join(model_dir, "idf")))
    distances = F.array(*[F.sqrt(cl.squared_distance(F.col("weights"), c)) for c in centres])
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    return features.select("id", distances.alias("distances")).select("id", nearest.alias("prediction"), "distances")


def cluster_new_articles(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the clustering of the labelled corpus, then assign articles of unlabelled corpora with it."""
    model_dir = model_dir or work_path(spark, "clustering-model")
    save_clustering(spark, data_dir, model_dir)
    return assign_to_saved(unlabelled_articles(spark, data_dir), model_dir)


def heaviest_words(articles: DataFrame, groups: DataFrame, top: int = 10) -> DataFrame:
    """``(cluster, position, word, occurrences, score)``: the words that set each cluster apart.

    ``groups`` gives each article's cluster as ``(id, prediction)``. A word's score is its
    occurrences in the cluster times its inverse document frequency over all ``groups``.
    Words are counted where the texts lie; a task ships counts, not texts.
    """
    # Copies of an article count once: their counts are divided by the number of rows.
    copies = articles.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).join(groups, "id")
    words_of = articles.select("id", F.explode(without_stop_words(words(F.col("text")))).alias("word"))
    counts = words_of.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n")).join(copies, "id")
    by_cluster = counts.groupBy(F.col("prediction").alias("cluster"), "word").agg(
        F.sum((F.col("n") / F.col("copies")).cast("long")).alias("occurrences"), F.count(F.lit(1)).alias("articles")
    )
    holding = F.sum("articles").over(Window.partitionBy("word"))
    idf = F.log((F.lit(groups.count()) + 1.0) / (holding + 1.0))
    scored = by_cluster.withColumn("score", F.col("occurrences") * idf).where("score > 0")
    position = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc(F.round("score", 6)), "word"))
    ranked = scored.withColumn("position", position).where(F.col("position") <= top)
    return ranked.select("cluster", "position", "word", "occurrences", "score")


def cluster_keywords(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """The ten heaviest words of each k-means cluster; the assignments they describe are written to ``out_dir``."""
    out_dir = out_dir or work_path(spark, "cluster-assignments")
    kmeans_assign(spark, data_dir, k).write.parquet(out_dir)
    return heaviest_words(labelled_articles(spark, data_dir).select("id", "text"), spark.read.parquet(out_dir).select("id", "prediction"))


def clustering_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Write ground-truth, prediction and synthetic-cluster CSV files; return the wide rows.

    ``truth`` holds ``id, w0..w19, label``; ``prediction`` the same weights with the
    0-based k-means cluster; ``synthetic`` the rows of :func:`gaussian_clusters`. The
    files are written by the executors, never collected.
    """
    out_dir = out_dir or work_path(spark, "clustering-export")
    df, centres = fitted_kmeans(spark, data_dir, k)
    wide = tf_ops.wide_columns(F.col("weights"), DEFAULT_NUM_FEATURES)
    truth = df.select("id", *wide, "label")
    write_csv(truth, os.path.join(out_dir, "truth"))
    write_csv(cl.assign(df, centres).select("id", *wide, "prediction"), os.path.join(out_dir, "prediction"))
    write_csv(gaussian_clusters(spark, data_dir), os.path.join(out_dir, "synthetic"))
    return truth


def gaussian_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, feature1..feature20, label)``: synthetic, well-separated clusters as ``cluster_specs`` asks for."""
    return cl.draw_clusters(read_table(spark, data_dir, "cluster_specs"))
