"""Tests for tokenization, TF-IDF and all clustering methods against a dense NumPy reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from ledewire.operators import many_models, stable_topics, topic_model
from ledewire.operators.terms import (
    deduplicate_titles,
    english_stop_words,
    materialize_title_vectors,
)
from ledewire.plans import topics as jobs
from ledewire.sources.tables import read_table
from tests import brute_force
from tests.brute_force import Corpus
from tests.odd_rows import HEADLINES
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    make_dataframe,
    read_records,
    rows,
    settings,
)


@pytest.fixture(scope="module")
def headlines(data_dir):
    return read_records(data_dir, "headlines")


@pytest.fixture(scope="module")
def corpus(spark, headlines):
    return Corpus(row["title"] for row in headlines)


@pytest.fixture(scope="module")
def topic_of(corpus):
    return corpus.k_means(iterations=20)


def assert_one_topic_per_title(labelled) -> dict:
    """Check that titles equal after lower-casing share a topic, and return each title's topic."""
    topics = {(title or "", topic) for title, topic in labelled}
    lowercased = {(title.lower(), topic) for title, topic in topics}
    assert len(lowercased) == len(dict(lowercased))
    assert {topic for _, topic in topics} <= {0, 1, 2}
    return dict(topics)


def assert_valid_clustering(corpus, labelled):
    topic_of = assert_one_topic_per_title(labelled)
    assert len(set(topic_of.values())) > 1
    assert corpus.settled_rows(topic_of) >= 0.9 * corpus.rows.sum()


def test_tokenize_titles(spark, data_dir, corpus):
    stop_words = set(english_stop_words())
    expected = [
        (title, position, term, term in stop_words)
        for title in corpus.titles
        for position, term in enumerate(brute_force.terms(title), start=1)
    ]
    assert len(stop_words) == 181
    assert_rows_equal(jobs.title_terms(spark, data_dir), expected)


def test_tf_idf(spark, data_dir, corpus):
    frequencies = corpus.frequencies
    weights = corpus.vectors
    expected = [
        (
            corpus.titles[row],
            bucket,
            int(frequencies[row, bucket]),
            weights[row, bucket],
        )
        for row, bucket in np.argwhere(frequencies).tolist()
    ]
    assert_rows_equal(jobs.tf_idf(spark, data_dir), expected)


def test_clustering_labels_every_row(spark, data_dir, headlines, corpus):
    result = rows(jobs.cluster_topics(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in result],
        [(row["source"], row["title"]) for row in headlines],
    )
    assert_valid_clustering(corpus, [row[1:] for row in result])


def test_stream_is_labelled_by_saved_model(spark, data_dir, headlines, corpus):
    result = rows(jobs.stream_topic_assign(spark, data_dir))
    expected = [(row["source"], row["title"], row["ts"]) for row in headlines]
    assert_rows_equal([row[:3] for row in result], expected)
    assert_valid_clustering(corpus, [(title, topic) for _, title, _, topic in result])


def test_held_out_rows_are_assigned_to_nearest_training_centroid(
    spark, data_dir, headlines
):
    last_day = max(row["polled_at"] for row in headlines).date()
    result = rows(jobs.topic_model_reuse(spark, data_dir))
    expected = [
        (row["source"], row["title"], row["polled_at"].date() == last_day)
        for row in headlines
    ]
    assert_rows_equal([row[:3] for row in result], expected)

    topic_of = assert_one_topic_per_title(
        (title, topic) for _, title, _, topic in result
    )
    training = Corpus(title for _, title, held_out, _ in result if not held_out)
    centroids = training.means(np.array([topic_of[title] for title in training.titles]))
    holdout = Corpus(title for _, title, held_out, _ in result if held_out)
    holdout.vectors = holdout.frequencies * training.weights
    is_nearest = holdout.nearest(centroids) == [
        topic_of[title] for title in holdout.titles
    ]
    assert (
        len(centroids) > 1
        and holdout.rows[is_nearest].sum() >= 0.9 * holdout.rows.sum()
    )


def test_overview_returns_topic_sizes_and_first_rows(spark):
    pairs = [(None, "a"), ("x", None), ("x", "b"), ("x", "b"), ("y", "c")]
    headlines = make_dataframe(spark, pairs, "source string, title string")
    by_source = SQLTransformer(
        statement="SELECT *, if(source = 'y', 2, 0) AS topic FROM __THIS__"
    )
    model = PipelineModel([by_source])
    assert rows(topic_model.topic_overview(headlines, model, n=3)) == [
        (0, 1, 4, "x", "b"),
        (0, 2, 4, "x", "b"),
        (0, 3, 4, "x", None),
        (2, 1, 1, "y", "c"),
    ]
    assigned = topic_model.assign_topics(headlines, model)
    assert rows(topic_model.filter_by_topic(assigned, 2)) == [("y", "c", 2)]


def test_overview_matches_model_assignments(spark, data_dir):
    headlines = read_table(spark, data_dir, "headlines").select("source", "title")
    model = topic_model.fit_topic_model(headlines)
    labelled = rows(topic_model.assign_topics(headlines, model))
    expected = [
        (topic, position, len(members), source, title)
        for topic, members in brute_force.group_by(labelled, lambda row: row[2]).items()
        for position, (source, title, _) in enumerate(members[:10], start=1)
    ]
    assert_rows_equal(topic_model.topic_overview(headlines, model), expected)


def test_topic_members_include_each_headline_once(spark, odd_dir):
    topic_of = dict(
        rows(jobs.reproducible_topics(spark, odd_dir).select("title", "topic"))
    )
    headlines = rows(read_table(spark, odd_dir, "headlines").select("source", "title"))
    labelled = [(*row, topic_of[row[1] or ""]) for row in headlines]
    members_by_topic = [
        [row for row in labelled if row[2] == topic] for topic in range(4)
    ]
    for topic, members in [
        *enumerate(members_by_topic),
        (None, max(members_by_topic, key=len)),
    ]:
        assert_rows_equal(jobs.topic_members(spark, odd_dir, topic), members)


def test_vector_partition_count_depends_on_data_size(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        vectors = materialize_title_vectors(
            deduplicate_titles(make_dataframe(spark, HEADLINES, "headlines"))
        )
    assert vectors.rdd.getNumPartitions() == 1


@pytest.mark.parametrize(
    "cluster", [topic_model.cluster_topics, stable_topics.reproducible_topics]
)
def test_three_topics_require_at_least_nine_rows(spark, cluster):
    below_min, at_min = (
        cluster(make_dataframe(spark, HEADLINES[:1] * n, "headlines")) for n in (8, 9)
    )
    assert below_min.isEmpty() and below_min.dtypes == at_min.dtypes
    assert at_min.select("topic").dropna().distinct().count() == 1


def test_reproducible_topics(spark, data_dir, corpus, topic_of):
    expected = [
        (title, topic_of[title], n) for title, n in zip(corpus.titles, corpus.rows)
    ]
    assert_rows_equal(jobs.reproducible_topics(spark, data_dir), expected)


def test_reproducible_topics_are_independent_of_row_order_and_partitioning(
    spark, cluster_like
):
    repartitioned = make_dataframe(spark, HEADLINES[::-1], "headlines").repartition(7)
    result = stable_topics.reproducible_topics(repartitioned).select("title", "topic")
    assert_rows_equal(
        result, Corpus(row[1] for row in HEADLINES).k_means(iterations=20).items()
    )


def test_topic_labels(spark, data_dir, headlines, topic_of):
    counts, totals = Counter(), Counter()
    for row in headlines:
        for word in brute_force.extract_keywords(row["title"]):
            counts[topic_of[row["title"]], word] += 1
            totals[word] += 1
    scored = [
        (topic, word, n, n * n / totals[word]) for (topic, word), n in counts.items()
    ]
    ranked = sorted(scored, key=lambda row: (-row[3], row[1]))
    expected = [
        (topic, position, *row[1:])
        for topic, words in brute_force.group_by(ranked, lambda row: row[0]).items()
        for position, row in enumerate(words[:10], start=1)
    ]
    assert_rows_equal(jobs.topic_labels(spark, data_dir), expected)


def test_topic_hourly_volume(spark, data_dir, headlines, topic_of):
    timestamped = [row for row in headlines if row["ts"]]
    hour_topics = [
        (brute_force.truncate_to_hour(row["ts"]), topic_of[row["title"] or ""])
        for row in timestamped
    ]
    hourly_totals = Counter(hour for hour, _ in hour_topics)
    expected = [
        (hour, topic, n, n / hourly_totals[hour])
        for (hour, topic), n in Counter(hour_topics).items()
    ]
    assert_rows_equal(jobs.topic_hourly_volume(spark, data_dir), expected)


def test_refit_warm_starts_from_previous_assignments(spark, data_dir, headlines):
    expected, previous_topics = [], {}
    for day in sorted({row["polled_at"].date() for row in headlines}):
        titles = [
            row["title"] or "" for row in headlines if row["polled_at"].date() <= day
        ]
        current_topics = Corpus(titles).k_means(iterations=5, known=previous_topics)
        for topic, members in brute_force.group_by(titles, current_topics.get).items():
            moved = sum(previous_topics.get(title, topic) != topic for title in members)
            expected.append((day, topic, len(members), moved))
        previous_topics = current_topics
    assert_rows_equal(jobs.topic_refresh(spark, data_dir), expected)


def test_skipped_day_is_included_in_next_refit(spark, tmp_path):
    records = [
        {"title": f"t{n}", "polled_at": utc_timestamp("23:59", day=1 + n // 5)}
        for n in range(10)
    ]
    headlines = make_dataframe(spark, records, "headlines")
    history = stable_topics.TopicHistory(spark, str(tmp_path))
    days = [utc_timestamp("00:00", day).date() for day in (1, 2, 2)]
    assert [history.refresh(headlines, day) for day in days] == [False, True, False]
    assert rows(history.movements().groupBy("day").sum("headlines", "moved")) == [
        (days[1], 10, 0)
    ]


def test_sweep_reports_correct_cost_for_converged_models(spark, data_dir, corpus):
    models = brute_force.group_by(
        rows(jobs.topic_count_sweep(spark, data_dir)), lambda row: row[0]
    )
    assert list(models) == [1, 2, 3, 4, 5, 6]
    assert np.allclose(models[1][0][2], np.average(corpus.vectors, 0, corpus.rows))
    for k, reported in models.items():
        centroids = {topic: np.array(centroid) for _, topic, centroid, _, _ in reported}
        topics = corpus.nearest(centroids)
        costs = corpus.rows * corpus.distances(centroids).min(0)
        means, cost_reduction = corpus.means(topics), 0
        for _, topic, _, size, cost in reported:
            assert topic < k and size == corpus.rows[topics == topic].sum()
            assert cost == pytest.approx(costs[topics == topic].sum(), abs=1e-6)
            cost_reduction += size * np.square(means[topic] - centroids[topic]).sum()
        assert cost_reduction <= 0.003 * costs.sum()
        assert k == 1 or costs.sum() < models[1][0][4]


def test_fits_one_model_per_source(spark, data_dir, headlines):
    by_source = brute_force.group_by(headlines, lambda row: row["source"])
    eligible = {
        name: group
        for name, group in by_source.items()
        if name is not None and len(group) >= 9
    }
    result = brute_force.group_by(
        rows(jobs.source_topics(spark, data_dir)), lambda row: row[0]
    )
    assert result.keys() == eligible.keys()
    for source, labelled in result.items():
        corpus = Corpus(row["title"] for row in eligible[source])
        assert_rows_equal(
            [row[1:3] for row in labelled], zip(corpus.titles, corpus.rows)
        )
        if len(np.unique(corpus.vectors, axis=0)) > 1:
            assert_valid_clustering(
                corpus, [(title, topic) for _, title, _, topic in labelled]
            )


@pytest.mark.parametrize("limit", [0, 800])
def test_source_exceeding_task_size_limit_gets_same_topics(spark, data_dir, limit):
    headlines = read_table(spark, data_dir, "headlines")
    expected = many_models.source_topics(headlines)
    assert_rows_equal(
        many_models.source_topics(headlines, bytes_per_task=limit), expected
    )
