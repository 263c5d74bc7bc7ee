"""Tests evaluating the models on holdout data. All fraud cases are synthetic."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from cardledger.models import anomalies, forecast, fraud, offers, segments
from cardledger.operators.records_sql import RESOLVED_LABELS
from cardledger.schema import FIELDS
from tests.support import (
    assert_same_rows,
    to_datetime,
    make_df,
    collect_rows,
    run_sql,
    txn,
)

NULL_FIELDS = dict.fromkeys(FIELDS[2:])


def area_under_roc(scores: dict[int, float], labels: dict[int, bool]) -> float:
    positive_scores, negative_scores = (
        np.array([score for key, score in scores.items() if labels.get(key) is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def labelled_history() -> tuple[list[dict], dict[int, bool]]:
    """Generate transactions and their fraud labels.

    Fraudulent transactions tend to be high-value, at night, non-chip and out of state.
    """
    rng, txns, labels = random.Random(5), [], {}
    for txn_id in range(1500):
        is_fraud = rng.random() < 0.1
        holder_id = str(rng.randrange(20))
        signal_prob = 0.8 if is_fraud else 0.05
        is_large, is_night, is_swiped, is_out_of_state = (
            rng.random() < signal_prob for _ in range(4)
        )
        hour = rng.randrange(5) if is_night else rng.randrange(8, 21)
        txns.append(
            txn(
                txn_id,
                to_datetime("2024-05-01")
                + timedelta(days=rng.randrange(240), hours=hour),
                client_id=holder_id,
                card_id=holder_id,
                amount=rng.lognormvariate(6 if is_large else 3, 0.5),
                use_chip=not is_swiped,
                merchant_state="TX" if is_out_of_state else "IA",
            )
        )
        labels[txn_id] = is_fraud
    edge_cases = [
        txn(-1, "2024-10-01", **NULL_FIELDS),
        txn(-2, "2024-09-30 23:59:59", **NULL_FIELDS),
    ]
    edge_cases += [
        txn(-3 - n, "2024-11-11", amount=amount)
        for n, amount in enumerate((0, -5, 99999999.99))
    ]
    return txns + edge_cases, labels


TXNS, LABELS = labelled_history()
HOLDOUT_IDS = {row["id"] for row in TXNS if row["date"] >= fraud.TRAINING_CUTOFF}


def make_label_rows(labels: dict[int, bool]) -> list[tuple]:
    unusable_labels = [
        (0, to_datetime("2025-02-01"), None),
        (10**9, to_datetime("2025-02-01"), True),
    ]
    return [
        (key, to_datetime("2025-01-01"), label) for key, label in labels.items()
    ] + unusable_labels


@pytest.mark.parametrize("job", [fraud.fraud_scoring, fraud.stream_fraud_scoring])
def test_detects_fraud_without_holdout_labels(spark, data_folder, job):
    train_labels = {
        key: label for key, label in LABELS.items() if key not in HOLDOUT_IDS
    }
    scored = job(
        spark, data_folder(stored_txns=TXNS, fraud_labels=make_label_rows(train_labels))
    ).collect()
    assert sorted(row.id for row in scored) == sorted(HOLDOUT_IDS)
    assert all(0 <= row.score <= 1 for row in scored)
    assert area_under_roc(dict(scored), LABELS) > 0.9


def test_fraud_model_is_saved_with_holdout_metrics(spark, data_folder, tmp_path):
    folder = data_folder(stored_txns=TXNS, fraud_labels=make_label_rows(LABELS))
    scores = dict(
        fraud.fraud_scoring(spark, folder, model_path=str(tmp_path)).collect()
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["labelled"] == len(HOLDOUT_IDS & LABELS.keys())
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(scores, LABELS), abs=0.005
    )

    # Scores do not depend on later rows, so the saved model reproduces them on truncated history.
    before_november_df = make_df(
        spark, "stored_txns", [r for r in TXNS if r["date"].month < 11]
    )
    model = fraud.FraudModel.load(spark, str(tmp_path))
    rescored = dict(
        model.score(fraud.build_behaviour_features(before_november_df)).collect()
    )
    assert all(
        rescored[key] == pytest.approx(scores[key])
        for key in rescored.keys() & HOLDOUT_IDS
    )


def test_features_are_unchanged_when_card_and_client_histories_are_sliced(
    spark, request
):
    def collect_features() -> list:
        features_df = fraud.build_behaviour_features(
            make_df(spark, "stored_txns", TXNS)
        )
        return features_df.select(
            "id", "log_pause", "state_hop", "above_own_level"
        ).collect()

    expected = collect_features()
    request.getfixturevalue("as_if_large")
    assert_same_rows(collect_features(), expected)


@pytest.mark.parametrize(
    "labels", [{}, {1: False, 2: False}], ids=["no labels", "no fraud"]
)
def test_fraud_scoring_handles_no_positive_labels(spark, data_folder, labels):
    txns = [txn(1), txn(2, amount=3), txn(3, "2024-12-01")]
    folder = data_folder(stored_txns=txns, fraud_labels=make_label_rows(labels))
    ((_, score),) = fraud.fraud_scoring(spark, folder).collect()
    assert 0 <= score <= 1


def test_detects_anomalies_without_labels(spark, data_folder):
    scored = anomalies.anomaly_scoring(spark, data_folder(stored_txns=TXNS)).collect()
    assert sorted(row.id for row in scored) == sorted(row["id"] for row in TXNS)
    assert all(math.isfinite(row.score) for row in scored)
    assert area_under_roc(dict(scored), LABELS) > 0.9


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (fraud.fraud_scoring, 0.9),
        (fraud.stream_fraud_scoring, 0.8),
        (anomalies.anomaly_scoring, 0.75),
    ],
)
def test_scores_meet_minimum_auc_on_sample_data(spark, sample_data, job, least_area):
    folder = sample_data / "sf0.01"
    labels = {
        row["id"]: row["is_fraud"]
        for row in run_sql(folder, RESOLVED_LABELS).to_pylist()
    }
    assert area_under_roc(dict(job(spark, str(folder)).collect()), labels) >= least_area


def test_four_client_profiles_cluster_into_four_segments(spark, data_folder, tmp_path):
    rng, rows = random.Random(6), []
    profiles = {"web": (5, 20, " online"), "rich": (5, 900, "A"), "busy": (60, 20, "A")}
    for profile, (count, mean_amount, city) in (
        profiles | {"chip": (5, 20, None)}
    ).items():
        fields = {"merchant_city": city, "use_chip": profile == "chip" or None}
        for client_no in range(15):
            amounts = (
                mean_amount * rng.uniform(0.7, 1.3)
                for _ in range(count + client_no % 2)
            )
            rows += [
                fields | {"client_id": f"{profile} {client_no}", "amount": a}
                for a in amounts
            ]
    rows += [{"client_id": "refunds only", "amount": -1}, {"client_id": None}]
    folder = data_folder(stored_txns=[txn(n, **row) for n, row in enumerate(rows)])
    segments_df = segments.client_segments(spark, folder, model_path=str(tmp_path))
    sizes = Counter(
        (row.client_id.split()[0], row.segment) for row in segments_df.collect()
    )
    assert sorted(segment for _, segment in sizes) == [0, 1, 2, 3]
    assert set(sizes.values()) == {15}
    saved_model = segments.Segmentation.load(spark, str(tmp_path))
    assert collect_rows(
        saved_model.assign(segments_df.drop("segment"))
    ) == collect_rows(segments_df)


def test_identical_clients_share_one_segment(spark, data_folder):
    folder = data_folder(stored_txns=[txn(n, client_id=str(n)) for n in range(3)])
    actual = collect_rows(segments.client_segments(spark, folder))
    assert actual == [
        (str(n), 0.0, pytest.approx(math.log(10)), 0.0, 1.0, 0) for n in range(3)
    ]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, data_folder
):
    rng, events = np.random.default_rng(7), []
    for offset in range(-84, 28):
        day = to_datetime("2024-11-01 09:00") + timedelta(days=offset)
        for state, base_rate in (("NY", 40), ("IA", 6), (None, 15)):
            events += [(day, state)] * rng.poisson(
                base_rate * (1.5 if day.weekday() > 4 else 1)
            )
    events += [(to_datetime("2024-08-10"), "gone"), (to_datetime("2024-11-02"), "new")]
    txns = [txn(n, day, merchant_state=state) for n, (day, state) in enumerate(events)]
    forecasts = forecast.state_volume_forecast(
        spark, data_folder(stored_txns=txns)
    ).collect()

    counts = Counter((state, day.date()) for day, state in events)
    rows_per_state = Counter(row.merchant_state for row in forecasts)
    assert rows_per_state == dict.fromkeys(["NY", "IA", None, "gone"], 28)
    for state, day, actual, baseline, predicted in forecasts:
        same_weekday = date(2024, 10, 25) + timedelta(days=(day.day - 1) % 7)
        assert (actual, baseline) == (counts[state, day], counts[state, same_weekday])
        assert 0 <= predicted < math.inf
    errors = [
        sum((row.actual_count - row[col_idx]) ** 2 for row in forecasts)
        for col_idx in (-1, -2)
    ]
    assert errors[0] < errors[1]

    train_folder = data_folder(
        stored_txns=[row for row in txns if row["date"].month < 11]
    )
    train_only_forecasts = forecast.state_volume_forecast(spark, train_folder).collect()
    assert {r[:2]: r[-1] for r in train_only_forecasts} == pytest.approx(
        {r[:2]: r[-1] for r in forecasts}
    )


def evaluate_recommendations(
    recommendations: list[tuple], txns: list[dict]
) -> tuple[int, int]:
    """Assert that recommendations are eligible and complete.

    Return the holdout hit counts of the recommendations and of a popularity baseline.
    """
    train_visits = defaultdict(set)
    holdout_visits = defaultdict(set)
    for row in txns:
        if None not in (row["client_id"], row["merchant_id"]):
            visits = (
                train_visits
                if row["date"] < to_datetime("2024-07-01")
                else holdout_visits
            )
            visits[row["client_id"]].add(row["merchant_id"])
    popularity = Counter(
        merchant for visited in train_visits.values() for merchant in visited
    )
    long_tail = sorted(
        popularity, key=lambda merchant: (-popularity[merchant], merchant)
    )[20:]
    by_client = defaultdict(dict)
    for client, rank, merchant in recommendations:
        by_client[client][rank] = merchant
    assert by_client.keys() <= train_visits.keys()
    hits = baseline_hits = 0
    for client, visited in train_visits.items():
        candidates = [merchant for merchant in long_tail if merchant not in visited]
        recommended = set(by_client[client].values())
        assert sorted(by_client[client]) == list(range(1, len(recommended) + 1))
        assert len(recommended) == len(candidates[:5]) and recommended <= set(
            candidates
        )
        hits += len(recommended & holdout_visits[client])
        baseline_hits += len(set(candidates[:5]) & holdout_visits[client])
    return hits, baseline_hits


def test_recommendations_favour_cities_where_clients_shop(
    spark, data_folder, at_both_sizes
):
    rng = random.Random(8)
    merchants = [
        (f"{city}-{n}", f"town {city}") for city in range(8) for n in range(12)
    ]
    visits = [
        (rng.choice(["2024-03-01", "2024-09-01"]), str(client), merchant)
        for client in range(80)
        for merchant in rng.choices(merchants[client % 8 * 12 :][:12], k=10)
    ]
    visits += [("2024-01-01", "everywhere", merchant) for merchant in merchants]
    visits += [
        ("2024-01-01", "nearly everywhere", merchant) for merchant in merchants[3:]
    ]
    visits += [
        ("2024-01-01", "0", ("no town", None)),
        ("2024-01-01", None, merchants[0]),
    ]
    visits += [
        ("2024-01-01", "no shop", (None, None)),
        ("2024-07-01", "too new", merchants[0]),
    ]
    txns = [
        txn(n, day, client_id=client, merchant_id=merchant, merchant_city=city)
        for n, (day, client, (merchant, city)) in enumerate(visits)
    ]
    recommendations = offers.merchant_recommendations(
        spark, data_folder(stored_txns=txns)
    ).collect()
    hits, baseline_hits = evaluate_recommendations(recommendations, txns)
    assert hits >= 1.5 * baseline_hits > 0


def test_recommendations_beat_popularity_baseline_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.1"
    txns = run_sql(
        folder, "SELECT date, client_id, merchant_id FROM stored_txns"
    ).to_pylist()
    recommendations = offers.merchant_recommendations(spark, str(folder)).collect()
    hits, baseline_hits = evaluate_recommendations(recommendations, txns)
    assert hits >= 1.5 * baseline_hits > 0
