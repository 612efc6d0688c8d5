"""Evaluate models against holdout data, synthetic ground truth or brute-force implementations."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from reelmart.learning import models, recommendations, topics
from reelmart.plans import learning
from reelmart.plans.dataset import Dataset
from reelmart.sources.tables import Store
from tests.inputs import comment


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_quality_metrics(spark, output: str, job_name: str):
    return Store(spark, output).table(f"{job_name}/quality").read().first()


def test_sentiment_model_meets_holdout_auc_threshold(spark, medium_dir, output):
    scores = learning.sentiment_model(spark, medium_dir, output).toPandas()
    assert len(scores) == Dataset(spark, medium_dir).comments.count()
    assert scores.p_positive.between(0, 1).all()
    holdout = scores[~scores.is_training & (scores.sentiment != "NEUTRAL")]
    auc = area_under_roc(holdout.sentiment == "POSITIVE", holdout.p_positive)
    assert auc >= 0.8
    metrics = read_quality_metrics(spark, output, "sentiment_model")
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)


def test_sentiment_model_has_no_keyword_or_temporal_leakage(spark, make_input):
    train_ts = "2024-09-30T23:59:59Z"
    test_ts = "2024-10-01T00:00:00Z"
    rows = [
        comment("good", text="LOVE sunny", at=train_ts),
        comment("poor", text="bad gloomy", at=train_ts),
    ]
    rows += [comment("later", text="love gloomy", at=test_ts)] * 9
    rows += [comment(text, text=text) for text in ("love", "bad", "sunny", "gloomy")]
    predictions = learning.sentiment_model(
        spark, make_input(video_comments=rows)
    ).collect()
    scores = {row.comment_id: row.p_positive for row in predictions}
    assert {row.comment_id for row in predictions if row.is_training} == {
        "good",
        "poor",
    }
    assert scores["gloomy"] < scores["love"] == scores["bad"] < scores["sunny"]


def test_like_model_meets_holdout_auc_threshold(spark, medium_dir, output):
    scores = learning.comment_like_model(spark, medium_dir, output).toPandas()
    comments = Dataset(spark, medium_dir).comments
    assert len(scores) == comments.dropna(subset=["published_at", "like_count"]).count()
    assert scores.p_liked.between(0, 1).all()
    holdout = scores[~scores.is_training]
    auc = area_under_roc(holdout.liked, holdout.p_liked)
    assert auc >= 0.65
    metrics = read_quality_metrics(spark, output, "comment_like_model")
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)


def test_commenter_segments_form_compact_clusters(spark, medium_dir, output):
    authors = learning.commenter_segments(spark, medium_dir, output).toPandas()
    comments = (
        Dataset(spark, medium_dir).comments.where("author_channel_id != ''").toPandas()
    )
    by_author = comments.groupby("author_channel_id")
    repeat_author_comments = by_author.filter(
        lambda group: group.comment_id.nunique() > 1
    )
    expected_counts = repeat_author_comments.author_channel_id.value_counts().to_dict()
    assert dict(zip(authors.author_channel_id, authors.n_comments)) == expected_counts

    log_features = np.log(authors[["n_comments", "n_videos", "avg_length"]])
    features = log_features.join(authors[["positive_share", "negative_share"]])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(authors.segment).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == authors.segment).mean() >= 0.95
    assert (
        distances[authors.index, authors.segment].sum()
        <= 0.6 * (features**2).to_numpy().sum()
    )

    scaler, kmeans = models.load_model(
        Store(spark, f"{output}/commenter_segments")
    ).stages
    assert (len(scaler.std), len(kmeans.clusterCenters())) == (5, 5)


def test_recommendations_outperform_popularity_baseline(spark, medium_dir, output):
    comments = defaultdict(list)
    for row in (
        Dataset(spark, medium_dir).comments.where("author_channel_id != ''").collect()
    ):
        comments[row.author_channel_id].append((row.comment_id, row.video_id))
    seen = {author: {video for _, video in rows} for author, rows in comments.items()}
    holdout = {
        author: min(comments[author])[1] for author in seen if len(seen[author]) >= 3
    }
    training = {author: seen[author] - {holdout.get(author)} for author in seen}
    popularity = Counter(video for videos in training.values() for video in videos)
    ranked_videos = sorted(popularity, key=lambda video: (-popularity[video], video))
    baseline_hits = sum(
        video in [item for item in ranked_videos if item not in training[author]][:10]
        for author, video in holdout.items()
    )

    recs = defaultdict(list)
    for row in (
        learning.video_recommendations(spark, medium_dir, output)
        .sort("rec_rank")
        .collect()
    ):
        assert row.held_out_video_id == holdout[row.author_channel_id]
        recs[row.author_channel_id].append(row.video_id)
    assert recs.keys() == holdout.keys()
    for author, videos in recs.items():
        assert (
            len(set(videos) & popularity.keys() - training[author]) == len(videos) == 10
        )
    hits = sum(holdout[author] in videos for author, videos in recs.items())
    assert hits > baseline_hits
    assert tuple(
        read_quality_metrics(spark, output, "video_recommendations")
    ) == pytest.approx((len(recs), hits / len(recs), baseline_hits / len(recs)))


def test_recommendations_match_brute_force_top_k(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_BLOCK", 4)
    train_pairs, holdout_authors = recommendations.split_holdout(
        Dataset(spark, odd_dir).comments
    )
    model = recommendations.Recommender(train_pairs)
    videos = model.videos.toPandas().set_index("video_id")
    local_share = videos.authors / videos.groupby("chart").authors.transform("sum")
    global_share = videos.authors / videos.authors.sum()
    weight = recommendations.POPULARITY_WEIGHT
    seen_by_author = (
        train_pairs.toPandas().groupby("author_channel_id").video_id.agg(list)
    )

    recs = (
        model.recommend(holdout_authors)
        .sort("rec_rank")
        .toPandas()
        .groupby("author_channel_id")
    )
    assert len(recs) == holdout_authors.count() > 20
    for author, author_recs in recs:
        seen = seen_by_author[author]
        affinity = videos.chart.map(
            videos.chart[seen].value_counts(normalize=True)
        ).fillna(0)
        scores = (1 - weight) * affinity * local_share + weight * global_share
        assert list(author_recs.score) == pytest.approx(
            list(scores[author_recs.video_id])
        )
        assert list(author_recs.score) == pytest.approx(
            list(scores.drop(seen).nlargest(10))
        )


def test_topic_model_recovers_themes_regardless_of_language(spark, make_input):
    rng = Random(6)
    themes = {
        "food": ["noodles", "phở", "recipe", "ngon"],
        "music": ["guitar", "nhạc", "chorus", "เพลง"],
        "games": ["boss", "level", "ゲーム", "speedrun"],
        "travel": ["beach", "biển", "hostel", "여행"],
    }
    stop_word_lists = [["the", "this", "and"], ["này", "là", "của"]]
    rows = [
        comment(
            f"m{n}",
            f"{theme}-{n % 15}",
            text=" ".join(rng.sample(words, 2) + stop_words),
        )
        for theme, words in themes.items()
        for n in range(150)
        for stop_words in [rng.choice(stop_word_lists)]
    ]
    result = learning.comment_topics(
        spark, make_input(video_comments=rows), n_topics=8
    ).toPandas()
    assert np.allclose(result.groupby("video_id").share.sum(), 1)
    dominant_topics = result.sort_values("share").groupby("video_id").last()
    assert len(dominant_topics) == 60
    for video_id, terms in dominant_topics.top_terms.items():
        assert set(terms.split()[:4]) == set(themes[video_id.split("-")[0]])


def test_topic_model_uses_full_corpus_and_flags_videos_without_terms(spark):
    n_videos, n_terms = 21_000, 135_000
    term_counts = spark.range(n_terms).selectExpr(
        f"string(id % {n_videos}) AS video_id", "string(id) AS term", "5D AS uses"
    )
    vocabulary = topics.build_vocabulary(term_counts)
    vectors = topics.build_document_vectors(term_counts, vocabulary, n_terms)
    assert vocabulary.select("index").distinct().count() == n_terms

    model = topics.fit(vectors, topics=2)
    assert model.stages[0].vocabSize() == n_terms
    assert model.stages[0].getSubsamplingRate() == 1
    videos = spark.range(n_videos - 1, n_videos + 1).selectExpr(
        "string(id) AS video_id"
    )
    flags = (
        topics.infer_topic_distributions(model, vectors, videos)
        .select("video_id", "has_terms")
        .distinct()
    )
    assert sorted(flags.collect()) == [("20999", True), ("21000", False)]


@pytest.mark.parametrize(
    "job",
    [
        learning.sentiment_model,
        learning.comment_like_model,
        learning.commenter_segments,
        learning.video_recommendations,
        learning.comment_topics,
    ],
)
def test_models_handle_insufficient_training_data(spark, empty_dir, example_dir, job):
    empty_result = job(spark, empty_dir)
    small_result = job(spark, example_dir)
    assert empty_result.isEmpty()
    assert empty_result.dtypes == small_result.dtypes
    assert small_result.count() == small_result.dropna().count()
