"""Tests for customer segmentation and product scoring, using brute-force references and synthetic clusters."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from caskline.operators import kmeans
from caskline.operators.segmentation import FEATURES
from caskline.plans.purchasing.reports import LISTING_FILE
from caskline.plans.segments import reports
from caskline.sources.outputs import OutputStore
from tests.support import (
    AS_OF,
    assert_same_rows,
    collect_by_key,
    override_spark_conf,
    item,
    line,
    fetch_sql_records,
)


def compute_z_scores(rows, like=None):
    def extract_features(customers):
        return pd.DataFrame(
            [[customer[name] for name in FEATURES] for customer in customers],
            dtype=float,
        )

    values = extract_features(rows)
    reference = extract_features(like or rows)
    return (
        ((values - reference.mean()) / reference.std(ddof=0).replace(0, np.nan))
        .fillna(0)
        .to_numpy()
    )


def assign_nearest_centroids(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def means(points, labels, k):
    empty_centroid = np.full(points.shape[1], np.inf)
    return np.array(
        [
            points[labels == n].mean(axis=0) if n in labels else empty_centroid
            for n in range(k)
        ]
    )


def run_lloyd_kmeans(points, labels, k):
    while not np.array_equal(
        labels, new_labels := assign_nearest_centroids(points, means(points, labels, k))
    ):
        labels = new_labels
    return labels


def inertia(points, labels):
    return ((points - means(points, labels, labels.max() + 1)[labels]) ** 2).sum()


def find_min_inertia(points, k):
    rng = np.random.default_rng(0)
    initial_labels = (
        assign_nearest_centroids(points, rng.choice(points, k, replace=False))
        for _ in range(60)
    )
    return min(
        inertia(points, run_lloyd_kmeans(points, init, k)) for init in initial_labels
    )


@pytest.fixture(scope="module")
def segments(spark, sample):
    return reports.customer_segmentation(spark, sample).collect()


@pytest.fixture(scope="module")
def scores(spark, sample):
    return collect_by_key(reports.item_priority_scores(spark, sample), "part_code")


@pytest.fixture(scope="module")
def segment_lines(sample, segments):
    """Group the sample invoice lines used for scoring by product and cluster."""
    cluster_by_customer = {row.customer: row.cluster for row in segments}
    lines = defaultdict(list)
    for sale in fetch_sql_records(sample, "typed_lines"):
        is_complete = None not in (
            sale["part_code"],
            sale["customer"],
            sale["invoice_date"],
        )
        if is_complete and sale["invoice_date"].year >= 2025:
            lines[sale["part_code"], cluster_by_customer[sale["customer"]]].append(sale)
    return lines


def test_segments_are_converged_near_optimal_and_numbered_by_spend(sample, segments):
    features = [
        tuple(row.values()) for row in fetch_sql_records(sample, "customer_rfm")
    ]
    assert_same_rows([row[:-1] for row in segments], features)
    points = compute_z_scores(segments)
    labels = np.array([row.cluster for row in segments])
    centroids = means(points, labels, 5)
    assert np.array_equal(assign_nearest_centroids(points, centroids), labels)
    assert all(np.diff(centroids[:, FEATURES.index("total_spent")]) < 0)
    assert inertia(points, labels) <= 1.05 * find_min_inertia(points, 5)


def test_segments_do_not_depend_on_partitioning(spark, sample, segments, as_if_large):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            reports.customer_segmentation(spark, sample).collect(), segments
        )


def test_kmeans_finds_small_outlier_clusters(spark):
    true_labels = np.repeat(np.arange(4), [15_000, 5_000, 30, 3])
    noise = np.random.default_rng(0).normal(size=(len(true_labels), 2))
    raw_points = np.array([[0, 0], [12, 0], [0, 100], [400, 400]])[true_labels] + noise
    points = (raw_points - raw_points.mean(axis=0)) / raw_points.std(axis=0)
    (model,) = kmeans.fit_kmeans(
        spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"])), [4], seed=1
    )
    assert sorted(model.sizes) == [3, 30, 5_000, 15_000]
    assert model.inertia == pytest.approx(inertia(points, true_labels), rel=1e-6)


def test_kmeans_converges_with_low_inertia_on_large_heavy_tailed_data(spark):
    rng = np.random.default_rng(1)
    line_counts = np.ceil(rng.pareto(1.5, 50_000))
    mean_amounts = rng.lognormal(4, 1, 50_000)
    features = np.column_stack(
        [
            line_counts,
            mean_amounts,
            line_counts * mean_amounts,
            rng.exponential(40, 50_000).round(),
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    (model,) = kmeans.fit_kmeans(
        spark.createDataFrame(pd.DataFrame(points, columns=list("abcd"))), [5], seed=42
    )
    labels = assign_nearest_centroids(points, model.centres)
    assert (
        np.mean(assign_nearest_centroids(points, means(points, labels, 5)) == labels)
        >= 0.99
    )
    sampling_weights = (points**2).sum(axis=1) / (points**2).sum()
    initial_labels = (
        assign_nearest_centroids(
            points, rng.choice(points, 5, replace=False, p=sampling_weights)
        )
        for _ in range(4)
    )
    assert inertia(points, labels) <= 1.05 * min(
        inertia(points, run_lloyd_kmeans(points, init, 5)) for init in initial_labels
    )


def test_distributed_fit_exactly_matches_driver_fit(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(600, 2)) + 9 * rng.integers(3, size=(600, 1))).round(1)
    points_df = spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"]))
    (driver_model,) = kmeans.fit_kmeans(points_df, [3], seed=5)
    monkeypatch.setattr(kmeans, "FETCHED_POINTS", 10)
    np.testing.assert_equal(
        tuple(kmeans.fit_kmeans(points_df, [3], seed=5)[0]), tuple(driver_model)
    )


def test_feature_scores_match_z_scores_used_for_clustering(spark, sample, segments):
    expected = [
        (row.customer, *point, row.cluster)
        for row, point in zip(segments, compute_z_scores(segments).tolist())
    ]
    assert_same_rows(
        reports.segment_feature_scores(spark, sample).collect(),
        expected,
        tolerance=1e-9,
    )


def test_empty_cluster_is_reseeded_only_when_candidates_are_given(spark):
    points_df = spark.sql("VALUES (0D), (1D), (5D) AS t (x)")
    initial_centroids = np.array([[0.0], [100.0]])
    assert list(kmeans.refine_clusters(points_df, [initial_centroids])[0].sizes) == [
        3,
        0,
    ]
    assert list(
        kmeans.refine_clusters(
            points_df, [initial_centroids], spares=np.array([[1.0], [5.0]])
        )[0].sizes
    ) == [2, 1]


def test_fewer_distinct_points_than_k_gives_one_segment_per_point(spark, tables):
    spend_by_customer = {"a": 1, "b": 9, "c": 9, "d": 5, "e": 1}
    input_dir = tables(
        invoice_lines=[
            line(customer=name, amount=amount)
            for name, amount in spend_by_customer.items()
        ]
    )
    actual = (
        reports.customer_segmentation(spark, input_dir)
        .select("customer", "cluster")
        .collect()
    )
    assert dict(actual) == {"a": 2, "b": 0, "c": 0, "d": 1, "e": 2}
    curve = dict(reports.segment_elbow_curve(spark, input_dir).collect())
    # Two features vary, and the squared z-scores of each sum to the number of customers.
    assert [curve[k] for k in (1, 3, 10)] == pytest.approx([10, 0, 0], abs=1e-9)


def test_elbow_curve_matches_exhaustive_search_on_small_input(spark, tables):
    rng = np.random.default_rng(3)
    lines = [
        line(
            AS_OF - timedelta(int(rng.integers(200))),
            customer=f"c{number % 7}",
            amount=rng.lognormal(4),
        )
        for number in range(17)
    ]
    input_dir = tables(invoice_lines=lines)
    points = compute_z_scores(fetch_sql_records(input_dir, "customer_rfm"))
    curve = dict(reports.segment_elbow_curve(spark, input_dir).collect())
    for k in (1, 2, 3):
        min_inertia = min(
            inertia(points, np.array(labels))
            for labels in itertools.product(range(k), repeat=7)
        )
        assert curve[k] == pytest.approx(min_inertia)


def test_sample_elbow_curve_is_close_to_best_random_restart(spark, sample, segments):
    curve = dict(reports.segment_elbow_curve(spark, sample).collect())
    assert list(curve) == list(range(1, 11))
    assert all(
        sse <= 1.1 * find_min_inertia(compute_z_scores(segments), k)
        for k, sse in curve.items()
    )


@pytest.mark.parametrize("planted", [3, 4])
def test_chosen_k_matches_true_cluster_count(spark, tables, planted):
    profiles = [(1, 10, 200), (1, 900, 5), (12, 10, 5), (12, 900, 200)][:planted]
    lines = [
        line(
            AS_OF - timedelta(age + member),
            customer=f"{cluster}-{member}",
            amount=amount + member,
        )
        for cluster, (line_count, amount, age) in enumerate(profiles)
        for member in range(10)
        for _ in range(line_count)
    ]
    curve = reports.choose_segment_count(spark, tables(invoice_lines=lines)).collect()
    assert [row.k for row in curve if row.chosen] == [planted]


@pytest.mark.parametrize("data", ["sample", "rough"])
def test_segments_initialized_from_spend_bands_match_reference_lloyd(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    customers = sorted(
        fetch_sql_records(input_dir, "customer_rfm"),
        key=lambda row: (-row["total_spent"], row["customer"]),
    )
    labels = run_lloyd_kmeans(
        compute_z_scores(customers), 5 * np.arange(len(customers)) // len(customers), 5
    ).tolist()
    expected = [
        (row["customer"], cluster, labels.count(cluster))
        for row, cluster in zip(customers, labels)
    ]
    assert_same_rows(
        reports.reproducible_segments(spark, input_dir).collect(), expected
    )


def test_identical_customers_are_assigned_to_lowest_numbered_cluster(spark, tables):
    lines = [line(customer=f"c{number}", amount=0.1) for number in range(7)] + [
        line(customer="small", amount=0)
    ]
    actual = reports.reproducible_segments(spark, tables(invoice_lines=lines)).collect()
    assert Counter((row.cluster, row.cluster_size) for row in actual) == {
        (0, 7): 7,
        (4, 1): 1,
    }


def test_profile_averages_features_per_segment(spark, sample, segments):
    grouped = pd.DataFrame(
        [row[1:] for row in segments], columns=[*FEATURES, "cluster"], dtype=float
    ).groupby("cluster")
    expected = [
        (int(cluster), len(members), *members[list(FEATURES)].mean().tolist())
        for cluster, members in grouped
    ]
    assert_same_rows(
        reports.segment_profile(spark, sample).collect(), expected, tolerance=1e-9
    )


def test_migration_assigns_prior_year_customers_with_current_saved_model(
    spark, sample, segments
):
    year_ago = date(2024, 8, 6)
    outputs = OutputStore.of(spark, None)
    history = defaultdict(list)
    migration = reports.segment_migration(spark, sample, target=outputs).collect()
    for sale in fetch_sql_records(sample, "typed_lines"):
        is_in_period = (
            date(2024, 1, 1) <= (sale["invoice_date"] or date.min) <= year_ago
        )
        if is_in_period and sale["has_part_code"] and sale["customer"]:
            history[sale["customer"]].append(sale)
    prior_features = {}
    for customer, sales in history.items():
        amounts = [
            sale["extended_price"]
            for sale in sales
            if sale["extended_price"] is not None
        ]
        recency = (year_ago - max(sale["invoice_date"] for sale in sales)).days
        mean = np.mean(amounts) if amounts else None
        prior_features[customer] = dict(
            zip(FEATURES, (len(sales), mean, sum(amounts), recency))
        )
    centroids = reports.load_segment_model(outputs).centres
    prior_labels = assign_nearest_centroids(
        compute_z_scores(list(prior_features.values()), like=segments), centroids
    ).tolist()
    prior = {
        customer: (prior_features[customer]["total_spent"], cluster)
        for customer, cluster in zip(prior_features, prior_labels)
    }
    current = {row.customer: (row.total_spent, row.cluster) for row in segments}
    assert sorted(row.customer for row in migration) == sorted(current | prior)
    for row in migration:
        assert (row.current_spent, row.current_cluster) == current.get(
            row.customer, (None, None)
        )
        assert (row.prior_spent, row.prior_cluster) == prior.get(
            row.customer, (None, None)
        )
        assert row.presence == (
            "new"
            if row.customer not in prior
            else "both" if row.customer in current else "lapsed"
        )


def test_segment_sales_aggregate_lines_by_product_and_cluster(
    spark, sample, segment_lines
):
    expected = []
    for key, sales in segment_lines.items():
        amounts = [
            sale["extended_price"]
            for sale in sales
            if sale["extended_price"] is not None
        ]
        mean = float(np.mean(amounts)) if amounts else None
        expected.append(
            (
                *key,
                len(sales),
                sum(sale["qty_sold"] or 0 for sale in sales),
                sum(amounts),
                mean,
            )
        )
    assert_same_rows(
        reports.item_segment_sales(spark, sample).collect(), expected, tolerance=1e-12
    )


def test_scores_weight_revenue_by_segment(scores, segment_lines):
    weighted_revenue = Counter()
    for (part, cluster), sales in segment_lines.items():
        weighted_revenue[part] += (5, 10, 4, 6, 3)[cluster] * sum(
            sale["extended_price"] or 0 for sale in sales
        )
    assert {part: row.total_weighted_score for part, row in scores.items()} == dict(
        weighted_revenue
    )
    totals = pd.Series(weighted_revenue, dtype=float)
    minmax_scores = (
        1 + 9 * ((totals - totals.min()) / (totals.max() - totals.min()))
    ).round(2)
    percentile_scores = (1 + 9 * totals.rank(pct=True)).round(2)
    for part, row in scores.items():
        assert (row.minmax_score, row.normalized_score) == (
            minmax_scores[part],
            percentile_scores[part],
        )
        assert row.decision == ("Keep" if percentile_scores[part] >= 4 else "Reduce")


def test_decision_summary_is_sorted_by_count_descending(spark, sample, scores):
    expected = []
    for decision, count in Counter(
        row.decision for row in scores.values()
    ).most_common():
        rows = [row for row in scores.values() if row.decision == decision]
        score_range = [agg(row.normalized_score for row in rows) for agg in (min, max)]
        expected.append(
            (decision, count, sum(row.total_revenue for row in rows), *score_range)
        )
    assert [
        tuple(row)
        for row in reports.assortment_decision_summary(spark, sample).collect()
    ] == expected


def test_top_priority_items_returns_five_highest_scores(spark, sample, scores):
    top_rows = sorted(
        scores.values(), key=lambda row: (-row.total_weighted_score, row.part_code)
    )[:5]
    expected = [
        (
            rank,
            row.part_code,
            row.total_weighted_score,
            row.total_revenue,
            row.total_quantity_sold,
        )
        for rank, row in enumerate(top_rows, start=1)
    ]
    assert_same_rows(reports.top_priority_items(spark, sample).collect(), expected)


def test_scored_listing_left_joins_scores_to_listing(spark, sample, scores):
    scores_by_part = {
        part: (row.total_weighted_score, row.normalized_score, row.decision)
        for part, row in scores.items()
    }
    listing = fetch_sql_records(sample, "purchase_report")
    expected = [
        (*product.values(), *scores_by_part.get(product["part_code"], (None,) * 3))
        for product in listing
    ]
    assert_same_rows(reports.scored_product_listing(spark, sample).collect(), expected)


def test_rerun_in_same_output_dir_includes_new_customers_and_products(spark, tables):
    outputs = OutputStore.of(spark, None)
    initial_lines = [line(amount=10)]
    initial_dir = tables(invoice_lines=initial_lines, stock_items=[item()])
    reports.customer_segmentation(spark, initial_dir, target=outputs)
    reports.scored_product_listing(spark, initial_dir, target=outputs)
    updated_dir = tables(
        invoice_lines=[*initial_lines, line(part=2, customer="New", amount=100_000)],
        stock_items=[item(), item(2)],
    )
    for _ in range(2):
        listing_df = reports.scored_product_listing(spark, updated_dir, target=outputs)
        assert dict(
            listing_df.select("part_code", "total_weighted_score").collect()
        ) == {1: 100, 2: 500_000}
        assert len(outputs.editions(LISTING_FILE).complete()) == 2
