"""Test the models against held-out events and on inputs with no usable training data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.helpers import (
    assert_same_result,
    make_events_df,
    collect_as_dict,
    rows,
    run_sql,
)
from viewlytics.models import (
    imputation,
    recommendations,
    returning,
    segments,
    unusual_accounts,
)
from viewlytics.operators import skew
from viewlytics.queries import predictions, sql
from viewlytics.queries.predictions import CUTOFF
from viewlytics.sources import tables

BEFORE_CUTOFF = f"event_time < DATE '{CUTOFF}'"
# Synthetic rows without a valid user ID or timestamp, which account-level models must exclude.
INVALID_VIEWS = [
    *({"user_id": user} for user in (None, 0, -1)),
    *({"user_id": 999, "start_watching": time} for time in (None, "2/30/2024 1:00")),
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_content_type_imputation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predicted = predictions.content_type_imputation(spark, data_dir).toArrow()
    expected_sql = """SELECT event_type, device_type, play_time_ms, count(*) AS row_count
               FROM view_events WHERE content_type IS NULL GROUP BY ALL"""
    assert_same_result(
        predicted.drop_columns("predicted_type"), run_sql(data_dir, expected_sql)
    )

    labeled = run_sql(data_dir, "FROM view_events WHERE content_type IS NOT NULL")
    title_counts = rows(labeled, "event_type")
    pair_counts = rows(labeled, "event_type", "content_type")
    dominant_types = {
        t: label
        for (t, label), n in pair_counts.items()
        if t is not None and n >= 0.8 * title_counts[t,]
    }
    assert set(rows(predicted, "predicted_type")) <= set(rows(labeled, "content_type"))
    for title, label in rows(predicted, "event_type", "predicted_type"):
        assert label == dominant_types.get(title, label)


def test_content_type_of_unseen_title_is_imputed_from_play_time(spark):
    play_time_by_type = {"Clip": 30_000, "Movie": 6_000_000}
    labeled = [
        {"content_type": label, "play_time_ms": ms}
        for label, ms in play_time_by_type.items()
    ] * 20
    unlabeled = [view | {"event_type": "New", "content_type": None} for view in labeled]
    predicted = imputation.impute_content_types(
        make_events_df(spark, labeled + unlabeled)
    )
    assert (
        collect_as_dict(predicted, "predicted_type", "play_time_ms")
        == play_time_by_type
    )


def test_play_time_estimates_outperform_median_baseline(spark, sample_dir):
    features = ["event_type", "content_type", "device_type"]
    estimated = predictions.play_time_estimation(spark, sample_dir).toArrow()
    post_cutoff_events = run_sql(
        sample_dir, f"FROM {sql.EVENTS} WHERE NOT {BEFORE_CUTOFF}"
    )
    assert {row[:3]: row[3] for row in rows(estimated)} == rows(
        post_cutoff_events, *features
    )

    valid_events_sql = f"{sql.EVENTS} WHERE play_time_ms BETWEEN 1 AND 86400000"
    train_median_sql = (
        f"SELECT median(play_time_ms) FROM {valid_events_sql} AND {BEFORE_CUTOFF}"
    )
    ((median,),) = rows(run_sql(sample_dir, train_median_sql))
    held_out = run_sql(sample_dir, f"FROM {valid_events_sql} AND NOT {BEFORE_CUTOFF}")
    test_rows = rows(held_out, *features, "play_time_ms")
    predicted = {row[:3]: row[4] for row in rows(estimated)}
    total_abs_error = sum(
        abs(predicted[row[:3]] - row[3]) for row in test_rows.elements()
    )
    assert total_abs_error <= 0.9 * sum(
        abs(median - row[3]) for row in test_rows.elements()
    )
    assert all(0 <= value <= 86_400_000 for value in predicted.values())


def test_segments_form_compact_non_empty_clusters(spark, sample_dir):
    users = predictions.viewer_segments(spark, sample_dir).toArrow()
    dayparts = enumerate(segments.SHARES)
    share_exprs = [
        f"avg((hour(event_time) // 6 = {i})::INT) AS {name}" for i, name in dayparts
    ]
    expected_sql = f"""SELECT user_id, {", ".join(share_exprs)}
                FROM (SELECT DISTINCT user_id, event_time FROM {sql.ACCOUNT_VIEWS}) GROUP BY ALL"""
    assert_same_result(users.drop_columns("segment"), run_sql(sample_dir, expected_sql))

    points = np.column_stack([users[name] for name in segments.SHARES])
    labels = users["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * total_sum_of_squares


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recommendations_are_complete_unseen_and_outperform_popularity(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    views_sql = f"""SELECT user_id, event_type, {BEFORE_CUTOFF} FROM {sql.ACCOUNT_VIEWS}
                WHERE event_type IS NOT NULL"""
    seen = defaultdict(set)
    held_out = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, title, is_before_cutoff in rows(run_sql(data_dir, views_sql)):
        (seen if is_before_cutoff else held_out)[user].add(title)
    recommended = predictions.title_recommendations(spark, data_dir)
    for user, rank, title in sorted(rows(recommended).elements()):
        recs_by_user[user].append(title)
        assert rank == len(recs_by_user[user])

    viewer_counts = Counter(title for titles in seen.values() for title in titles)
    popular_titles = sorted(
        viewer_counts, key=lambda title: (-viewer_counts[title], title)
    )
    assert recs_by_user.keys() <= seen.keys()
    hits = baseline_hits = 0
    for user, titles in seen.items():
        unseen = [title for title in popular_titles if title not in titles]
        assert (
            len(set(recs_by_user[user]) & set(unseen))
            == len(recs_by_user[user])
            == min(10, len(unseen))
        )
        hits += not held_out[user].isdisjoint(recs_by_user[user])
        baseline_hits += not held_out[user].isdisjoint(unseen[:10])
    # The tables in awkward_dir are random, so they contain no user preferences to learn.
    assert folder == "awkward_dir" or hits > 1.5 * baseline_hits


def test_return_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    users = predictions.return_prediction(spark, sample_dir).toArrow()
    expected_sql = f"""
        SELECT user_id, count(DISTINCT event_time::DATE) FILTER ({BEFORE_CUTOFF}) AS active_days,
               bool_or(event_time::DATE - DATE '{CUTOFF}' BETWEEN 0 AND 13) AS returned
        FROM {sql.ACCOUNT_VIEWS} GROUP BY user_id HAVING active_days > 0"""
    assert_same_result(
        users.drop_columns("return_chance"), run_sql(sample_dir, expected_sql)
    )

    probs = users["return_chance"].to_numpy()
    returned = users["returned"].to_numpy()
    assert (np.sign(probs[returned][:, None] - probs[~returned]).mean() + 1) / 2 >= 0.75
    assert abs(probs.mean() - returned.mean()) <= 0.15


def test_return_probabilities_do_not_leak_post_cutoff_data(spark):
    train_views = [
        {"user_id": user, "start_watching": f"{month}/{day}/2024 1:00"}
        for user in range(1, 30)
        for month, day in [(1, 5), (2, 1), (2, 27), (3, 9), (3, 16)][: user % 5 + 1]
    ]
    future_views = [
        {"user_id": user, "start_watching": "3/18/2024 0:00"}
        for user in range(1, 40, 2)
    ]
    without_future, with_future = (
        collect_as_dict(
            returning.predict_returns(events, CUTOFF), "user_id", "return_chance"
        )
        for events in (
            make_events_df(spark, train_views),
            make_events_df(spark, train_views + future_views),
        )
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_models_handle_minimal_training_data(spark):
    events = make_events_df(spark, [{"content_type": None}])
    assert list(rows(imputation.impute_content_types(events), "predicted_type")) == [
        (None,)
    ]
    estimated = imputation.estimate_play_times(events, date(2024, 1, 1))
    assert list(rows(estimated, "predicted_ms")) == [(0,)]
    # The only training example did not return, so Laplace smoothing gives a probability of 1/3.
    assert returning.predict_returns(events, CUTOFF).collect() == [(1, 1, False, 1 / 3)]
    assert list(rows(segments.segment_viewers(events))) == [(1, 0, 1, 0, 0, 0)]
    assert recommendations.recommend_titles(events, CUTOFF).isEmpty()


def test_detects_anomalous_accounts_injected_into_sample_data(spark, sample_dir):
    def make_account_views(user_id, count, **overrides):
        defaults = {
            "start_watching": lambda i: f"2/{i % 28 + 1}/2024 20:{i % 60}",
            "play_time_ms": lambda i: i + 1,
        }
        views = [
            {name: generate(i) for name, generate in (defaults | overrides).items()}
            for i in range(count)
        ]
        return [view | {"user_id": user_id} for view in views]

    synthetic_views = [
        *make_account_views(
            1, 600, start_watching=lambda i: f"2/1/2024 {i % 24}:{i // 24}"
        ),
        *make_account_views(2, 60, play_time_ms=lambda i: 30_000),
        *make_account_views(3, 60, play_time_ms=lambda i: 0),
        *make_account_views(
            4, 60, session_id=lambda i: f"d{i % 30}", province=lambda i: f"p{i % 15}"
        ),
        *make_account_views(5, 60),
    ]
    events = tables.view_events(spark, sample_dir).unionByName(
        make_events_df(spark, synthetic_views)
    )
    scored = unusual_accounts.score_accounts(events).toArrow()
    labels = collect_as_dict(scored, "user_id", "looks_like")
    scores = collect_as_dict(scored, "user_id", "unusual_score")
    assert [labels[user] for user in range(1, 6)] == [
        "bot",
        "bot",
        "test",
        "resale",
        None,
    ]
    assert {1, 2, 3, 4} <= set(sorted(scores, key=scores.get)[-7:])
    assert sum(label is not None for label in labels.values()) <= 0.02 * len(labels)


def test_skew_handling_does_not_change_recommendations(spark, monkeypatch):
    rng = random.Random(0)
    titles_by_user = {
        user: rng.sample(range(40), rng.choice([1, 3, 8, 25])) for user in range(3, 9)
    }
    titles_by_user |= {1: range(100), 2: range(0, 105, 2), 9: range(100, 105)}
    views = [
        {"user_id": user, "event_type": f"T{t}"}
        for user, titles in titles_by_user.items()
        for t in titles
    ]
    events = make_events_df(spark, views)
    expected = rows(recommendations.recommend_titles(events, CUTOFF))
    monkeypatch.setattr(skew, "split_busy_keys", lambda df, _keys: (df.limit(0), df))
    assert rows(recommendations.recommend_titles(events, CUTOFF)) == expected
    assert Counter(user for user, _, _ in expected) == dict.fromkeys(
        titles_by_user, 10
    ) | {1: 5}


def test_province_is_imputed_only_when_city_has_dominant_province(spark):
    locations = [
        *[("port", "north")] * 5
        + [("PORT", "North")] * 4
        + [("port", "south"), ("Port", None)],
        *[("hill", "north"), ("hill", "south"), ("hill", None), ("hill", None)],
        *[("cove", None), ("cape", "isle"), (None, None)],
    ]
    events = make_events_df(
        spark, [{"city": city, "province": province} for city, province in locations]
    )
    expected = [("Port", 1, 10, "North"), ("Hill", 2, 2, None), ("Cove", 1, 0, None)]
    assert rows(imputation.impute_provinces(events)) == Counter(expected)


def test_play_time_estimates_fall_back_to_content_type_and_ignore_invalid_values(spark):
    def make_views(title, content_type, play_times, day="1/1"):
        view = {
            "event_type": title,
            "content_type": content_type,
            "start_watching": f"{day}/2024 0:00",
        }
        return [view | {"play_time_ms": ms} for ms in play_times]

    train_views = [
        *make_views("Epic", "Movie", [9_000_000] * 10 + [None, -1, 0, 2**40] * 10),
        *make_views("Film", "Movie", [5_000_000] * 20),
        *make_views(None, "Clip", [20_000] * 40),
    ]
    expected = {
        ("Epic", "Movie"): 9_000_000,
        ("Unseen", "Movie"): 5_000_000,
        (None, "Movie"): 5_000_000,
        (None, None): 20_000,
    }
    test_views = [
        view for case in expected for view in make_views(*case, [1] * 50, day="3/18")
    ]
    estimated = imputation.estimate_play_times(
        make_events_df(spark, train_views + test_views), CUTOFF
    )
    assert {row[:2]: row[4] for row in rows(estimated)} == pytest.approx(
        expected, rel=0.03
    )


def test_segmentation_recovers_synthetic_daypart_clusters(spark):
    views = [
        {"user_id": user, "start_watching": f"3/10/2024 {hour}:{minute}"}
        for user in range(1, 61)
        for minute, hour in enumerate(
            [6 * (user % 4) + 2] * (4 + user % 7) + [user * 5 % 24]
        )
    ]
    actual = segments.segment_viewers(
        make_events_df(spark, views + views[:50] + INVALID_VIEWS)
    )
    assert collect_as_dict(actual, "user_id", "segment") == {
        user: user % 4 for user in range(1, 61)
    }


def test_predicts_return_for_regular_viewers_but_not_lapsed_viewers(spark):
    views = [
        {
            "user_id": user,
            "start_watching": f"{date(2024, 1, 1) + timedelta(day)} 12:00:00",
        }
        for user in range(1, 41)
        for day in range(user % 5, 91 if user % 2 else user + 5, 2 + user % 6)
    ]
    predicted = returning.predict_returns(
        make_events_df(spark, views + INVALID_VIEWS), CUTOFF
    )
    prediction_rows = rows(predicted, "user_id", "returned", "return_chance")
    actual = {user: (returned, prob > 0.5) for user, returned, prob in prediction_rows}
    assert actual == {user: (user % 2 == 1,) * 2 for user in range(1, 41)}


def test_account_signals_match_reference_sql_on_edge_cases(spark, awkward_dir):
    expected_sql = f"""
        SELECT user_id, count(*) AS view_count,
               count(DISTINCT session_id) FILTER ({sql.IS_KNOWN_DEVICE}) AS devices,
               count(DISTINCT nullif(lower(trim(province)), '')) AS provinces,
               count(event_time) / greatest(count(DISTINCT event_time::DATE), 1) AS views_per_day,
               count(event_time) ** 2 / greatest(sum(in_hour), 1) AS hours_in_use,
               greatest(max(alike) - 1, 0) / (count(*) + 10) AS same_play_time_share,
               (count(*) - count(played)) / (count(*) + 10) AS unplayed_share
        FROM (
            SELECT *, CASE WHEN play_time_ms BETWEEN 1 AND 86400000 THEN play_time_ms END AS played,
                   count(played) OVER (PARTITION BY user_id, played) AS alike,
                   count(event_time) OVER (PARTITION BY user_id, hour(event_time)) AS in_hour
            FROM {sql.DISTINCT_EVENTS} WHERE user_id > 0
        ) GROUP BY user_id"""
    signals = unusual_accounts.account_signals(tables.view_events(spark, awkward_dir))
    assert_same_result(signals.toArrow(), run_sql(awkward_dir, expected_sql))
