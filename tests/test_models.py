"""Tests that evaluate the models on their training objectives and on held-out data."""

import math
import random

import numpy as np
import pytest

from tasktally.models.likelihood import CompletionModel, completion_likelihood
from tasktally.models.regions import user_geo_clusters
from tasktally.models.smoothing import smoothed_user_rates
from tasktally.operators.locations import get_geolocated_users
from tasktally.sources.tables import read_todos, read_users
from tests.support.awkward import make_edge_case_tables
from tests.support.results import query, to_sorted_rows
from tests.support.tables import todo, user


def make_users_at(coordinates):
    return [
        user(n, lat=f"{lat:.9f}", lng=f"{lng:.9f}")
        for n, (lat, lng) in enumerate(coordinates)
    ]


def assert_good_regions(spark, data_dir, num_clusters):
    assignments = np.array(to_sorted_rows(user_geo_clusters(spark, data_dir)))
    locations = np.array(
        to_sorted_rows(
            get_geolocated_users(read_users(spark, data_dir)), "user_id", "x", "y", "z"
        )
    )
    assert np.array_equal(assignments[:, 0], locations[:, 0])
    labels = assignments[:, 1]
    centroids = assignments[:, 2:]
    points = locations[:, 1:]
    assert set(labels) == set(range(num_clusters))
    centroid_distances = np.linalg.norm(points - centroids, axis=1)
    for label in range(num_clusters):
        mean = points[labels == label].mean(axis=0)
        assert np.allclose(centroids[labels == label], mean, rtol=0, atol=1e-12)
        assert (
            np.linalg.norm(points - mean, axis=1) >= centroid_distances - 0.01
        ).all()
    assert (centroid_distances**2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_geo_clusters_on_sample_data_are_valid_and_deterministic(
    spark, strained_spark, sample_dir
):
    assert_good_regions(spark, sample_dir, 8)
    first_df, second_df = (
        user_geo_clusters(session, sample_dir) for session in (spark, strained_spark)
    )
    assert to_sorted_rows(first_df) == to_sorted_rows(second_df)


@pytest.mark.parametrize(
    ("places", "regions"),
    [
        (
            [
                (math.degrees(math.asin(n / 1000)), n * 137.5 % 360 - 180)
                for n in range(-999, 999)
            ],
            8,
        ),
        ([(48 + n % 30 / 1e4, 11 + n // 30 / 1e4) for n in range(900)], 8),
        ([(side * 40 + n / 1e6, 0) for side in (-1, 1) for n in range(5)], 8),
        ([(90, 1), (90, 2), (5, 180), (5, -180), (0, 0), (-0.0, -0.0)], 3),
        ([(1, 2)], 1),
    ],
    ids=["whole globe", "one town", "two specks", "three places", "one user"],
)
def test_geo_clusters_handle_edge_case_distributions(spark, tables, places, regions):
    assert_good_regions(spark, tables(raw_users=make_users_at(places)), regions)


def mean_log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    terms = [
        log_beta(completed + alpha, total - completed + beta)
        for total, completed in counts
    ]
    return sum(terms) / len(terms) - log_beta(alpha, beta)


def assert_best_prior(spark, data_dir):
    counts_sql = """
        SELECT userid, count(*), count(*) FILTER (completed) FROM raw_todos
        WHERE userid IS NOT NULL GROUP BY userid
    """
    actual = to_sorted_rows(smoothed_user_rates(spark, data_dir))
    alpha, beta = actual[0][3:5]
    assert actual == [
        (
            user_id,
            total,
            completed,
            alpha,
            beta,
            pytest.approx((completed + alpha) / (total + alpha + beta)),
        )
        for user_id, total, completed in to_sorted_rows(query(data_dir, counts_sql))
    ]
    counts = [row[1:3] for row in actual]
    grid = np.geomspace(0.01, 1000, 60)
    best_log_likelihood = max(
        mean_log_likelihood(counts, a, b) for a in grid for b in grid
    )
    assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 1000
    assert mean_log_likelihood(counts, alpha, beta) >= best_log_likelihood - 1e-4


def test_fitted_prior_likelihood_is_no_worse_than_grid_search(
    spark, sample_dir, awkward_dir, tables
):
    all_completed_dir = tables(raw_todos=[todo(n, n % 5, True) for n in range(50)])
    equal_rates_dir = tables(
        raw_todos=[todo(n, n % 5, n % 3 == 0) for n in range(9000)]
    )
    for data_dir in (sample_dir, awkward_dir, all_completed_dir, equal_rates_dir):
        assert_best_prior(spark, data_dir)


def gain_over_owner_rates(spark, data_dir, scores_df):
    """Return the reduction in held-out log loss versus a baseline of smoothed per-user rates."""
    todos_df = scores_df.join(
        read_todos(spark, data_dir).select("request_id", "user_id"), "request_id"
    )
    todos_df = (
        todos_df.where("completed is not null").fillna(-99, ["user_id"]).toPandas()
    )
    train_counts_df = (
        todos_df[~todos_df.held_out].groupby("user_id").completed.agg(["sum", "count"])
    )
    held_out_df = (
        todos_df[todos_df.held_out].join(train_counts_df, on="user_id").fillna(0)
    )

    def log_loss(probability):
        return -np.log(
            np.where(held_out_df.completed, probability, 1 - probability)
        ).mean()

    return log_loss((held_out_df["sum"] + 1) / (held_out_df["count"] + 2)) - log_loss(
        held_out_df.probability
    )


def test_title_features_beat_baseline_and_saved_model_reproduces_scores(
    spark, sample_dir, out
):
    scores_df = completion_likelihood(spark, sample_dir, out)
    assert gain_over_owner_rates(spark, sample_dir, scores_df) > 0.05
    model = CompletionModel.load(spark, f"{out}/models/completion")
    columns = ("request_id", "probability")
    rescored_df = model.score(read_todos(spark, sample_dir))
    assert to_sorted_rows(rescored_df, *columns) == to_sorted_rows(scores_df, *columns)


@pytest.mark.parametrize(
    ("owners", "evenness"), [(1, 1), (12, 0.3), (400, 0.1), (3000, 0.5)]
)
def test_uninformative_titles_do_not_degrade_log_loss(spark, tables, owners, evenness):
    rng = random.Random(0)
    rates = [rng.betavariate(evenness, evenness) for _ in range(owners)]
    assignments = enumerate(rng.randrange(owners) for _ in range(6000))
    todos = [
        todo(n, user_id, rng.random() < rates[user_id], f"w{n % 701} x{n}")
        for n, user_id in assignments
    ]
    data_dir = tables(
        raw_todos=todos,
        raw_users=[user(n, company=f"f{n // 3}") for n in range(owners)],
    )
    assert (
        gain_over_owner_rates(spark, data_dir, completion_likelihood(spark, data_dir))
        > -0.01
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, strained_spark, tables
):
    rows_by_table = make_edge_case_tables(seed=7)
    flipped_todos = [
        (
            {**row, "completed": not row["completed"]}
            if row["request_id"] % 5 == 0
            else row
        )
        for row in rows_by_table["raw_todos"]
    ]
    columns = ("request_id", "probability")
    original_scores = to_sorted_rows(
        completion_likelihood(spark, tables(**rows_by_table)), *columns
    )
    flipped_scores_df = completion_likelihood(
        strained_spark, tables(**rows_by_table | {"raw_todos": flipped_todos})
    )
    assert original_scores == to_sorted_rows(flipped_scores_df, *columns)
    assert len(original_scores) == len(flipped_todos) and all(
        0 < probability < 1 for _, probability in original_scores
    )


@pytest.mark.parametrize(
    ("flag", "expected"), [(None, 0.5), (True, 0.75), (False, 0.25)]
)
def test_scores_with_unlabelled_or_single_class_training_data(
    spark, tables, flag, expected
):
    scores_df = completion_likelihood(
        spark, tables(raw_todos=[todo(n, 1, flag) for n in range(3)])
    )
    assert to_sorted_rows(scores_df, "probability") == [(pytest.approx(expected),)] * 3


def test_all_predictive_words_are_weighted_in_large_vocabulary(spark, tables):
    todos = [todo(n, 1, n % 5002 % 2 == 0, f"w{n % 5002}") for n in range(5002 * 25)]
    scores_df = completion_likelihood(spark, tables(raw_todos=todos)).where("held_out")
    assert (
        scores_df.where("abs(probability - int(completed)) < 0.3").count()
        > 0.98 * 5002 * 5
    )


@pytest.mark.parametrize(
    "job", [user_geo_clusters, smoothed_user_rates, completion_likelihood]
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
