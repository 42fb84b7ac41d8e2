"""Queries without reference SQL, checked by brute force on the smallest real tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.plans import features, messages, models
from tessera.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    df, centres = models.fitted_kmeans(spark, small_dir)
    pdf = cl.assign(df, centres).select("id", "label", "weights", "prediction", "distance").toPandas()
    return pdf, np.array(centres)


def test_cost_and_silhouette_by_brute_force(spark, small_dir, fitted):
    pdf, centres = fitted
    x = np.stack(pdf.weights)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert (d.argmin(1) == pdf.prediction).all()
    cost = models.kmeans_cost(spark, small_dir).first()["cost"]
    assert cost == pytest.approx(d.min(1).sum(), rel=1e-6)
    pair = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    pred = pdf.prediction.to_numpy()
    s = []
    for i in range(len(x)):
        own = pred == pred[i]
        if own.sum() <= 1 or len(set(pred)) == 1:
            s.append(0.0)
            continue
        a = pair[i, own].sum() / (own.sum() - 1)
        b = min(pair[i, pred == c].mean() for c in set(pred) if c != pred[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = models.kmeans_silhouette(spark, small_dir).first()["silhouette"]
    assert got == pytest.approx(float(np.mean(s)), abs=1e-6)


def test_label_agreement_and_prediction_table(spark, small_dir, fitted):
    pdf, _ = fitted
    agreement = models.kmeans_label_agreement(spark, small_dir).toPandas()
    assert agreement.articles.sum() == len(pdf)
    per_label = agreement.groupby("label").articles.sum().to_dict()
    assert per_label == pdf.groupby("label").size().to_dict()
    wide = models.prediction_wide_features(spark, small_dir).toPandas().set_index("id")
    assigned = models.kmeans_assign(spark, small_dir).toPandas().set_index("id")
    assert (wide.prediction == assigned.prediction.loc[wide.index]).all()
    truth = features.wide_features(spark, small_dir).toPandas().set_index("id")
    cols = [f"w{i}" for i in range(20)]
    assert np.allclose(wide.loc[truth.index, cols].to_numpy(), truth[cols].to_numpy(), atol=1e-12)


def test_matched_messages_by_brute_force(spark, small_dir):
    terms = messages.watch_list(spark, small_dir, "first_match10")
    tw = tables.tweets(spark, small_dir).toPandas()
    first = tw.sort_values(["tweet_id", "received_at"], kind="stable").groupby("tweet_id").head(1)

    def term_of(text):
        if text is None or (isinstance(text, float) and np.isnan(text)):
            return None
        return next((t for t in terms if t in text), None)

    first = first.assign(hashtag=first.text.map(term_of)).dropna(subset=["hashtag"])
    got = messages.matched_messages(spark, small_dir).select("tweet_id", "detail.text", "detail.user_id", "hashtag").toPandas()
    want = first[["tweet_id", "text", "user_id", "hashtag"]]
    merged = got.merge(want, on="tweet_id", suffixes=("", "_w"))
    assert len(got) == len(want) == len(merged)
    assert (merged.hashtag == merged.hashtag_w).all() and (merged.user_id == merged.user_id_w).all()
    assert (merged.text.fillna("") == merged.text_w.fillna("")).all()


def test_lda_topics_are_ordered(spark, small_dir):
    topics = models.lda_topics(spark, small_dir).toPandas().sort_values(["topic", "rank"])
    assert len(topics) == 9
    for _, group in topics.groupby("topic"):
        assert group.weight.is_monotonic_decreasing and group.bucket.nunique() == 3
        assert group.weight.sum() <= 1.0 + 1e-12
