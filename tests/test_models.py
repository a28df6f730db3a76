"""Tests that compare regressions with NumPy and evaluate trained models on held-out rows."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatstar.errors import DataQualityError, FlatstarError
from flatstar.models import queries
from flatstar.models.anomalies import rank_by_anomaly_score
from flatstar.models.evaluation import MODEL_SCORES
from flatstar.models.prices import TOWN_EFFECTS, PriceModel
from flatstar.models.segments import PROFILE_FEATURES, segment_towns
from flatstar.schemas import AREA_REVIEWS, STAGED_OFFERS
from tests.builders import add_parquet_file, fact, location, offers, staged, write_star
from tests.compare import assert_same_rows, run_sql, to_tuples

PROFILE_SCHEMA = (
    "region string, city string, offers bigint, median_m2 double, median_area double"
)


def read_parquet_rows(source_dir, table):
    return pq.read_table(Path(source_dir, f"{table.name}.parquet")).to_pylist()


def generate_random_facts(count, location_keys, date_keys, market_keys=(1, 2)):
    rng = random.Random(count)
    return [
        fact(
            location_key=rng.choice(location_keys),
            date_key=rng.choice(date_keys),
            market_key=rng.choice(market_keys),
            area=rng.uniform(20, 120),
            price=rng.uniform(1e5, 9e5),
        )
        for _ in range(count)
    ]


def test_hedonic_fits_match_least_squares_or_are_null_if_rank_deficient(
    spark, tmp_path
):
    regions = ["Fit", "Fit", "Fit", "One town", "Dependent", "Dependent", "Too few"]
    towns = [location(key, region=region) for key, region in enumerate(regions, 1)]
    valid_facts = generate_random_facts(200, [1, 2, 3], range(1, 30))
    excluded_facts = [
        fact(price=1.0),
        fact(area=None),
        fact(area=9.9),
        fact(area=1500.1),
        fact(date_key=99),
    ]
    insufficient_facts = generate_random_facts(40, [4], [1, 2]) + generate_random_facts(
        29, [7], [1, 2]
    )
    collinear_facts = generate_random_facts(
        20, [5], [1, 2], [1]
    ) + generate_random_facts(21, [6], [1, 2], [2])
    source_dir = write_star(
        tmp_path,
        valid_facts + excluded_facts + insufficient_facts + collinear_facts,
        dim_location=towns,
    )

    design_matrix = [
        [
            1,
            math.log(row["area"]),
            math.log(1000 * row["location_key"]),
            2 - row["market_key"],
            row["date_key"] - 1,
        ]
        for row in valid_facts
    ]
    coefficients, residual_sum_squares, *_ = np.linalg.lstsq(
        design_matrix, np.log([row["price"] for row in valid_facts])
    )
    assert_same_rows(
        queries.hedonic_price_regression(spark, source_dir).collect(),
        [
            ("Fit", 200, *coefficients, math.sqrt(residual_sum_squares[0] / 200)),
            ("One town", 40, *[None] * 6),
            ("Dependent", 41, *[None] * 6),
        ],
    )


def test_town_adjusted_index_matches_dummy_variable_regression(spark, tmp_path):
    connected_facts = generate_random_facts(
        60, [1, 2, 3], [1, 2, 3]
    ) + generate_random_facts(30, [4, 5], [3, 4])
    disconnected_facts = [
        fact(location_key=6, date_key=5),
        fact(location_key=6, date_key=6),
    ]
    source_dir = write_star(
        tmp_path,
        connected_facts
        + disconnected_facts
        + [fact(area=0.0, date_key=5), fact(location_key=99)],
    )

    design_matrix = np.array(
        [
            [*np.eye(5)[row["location_key"] - 1], *np.eye(4)[row["date_key"] - 1]]
            for row in connected_facts
        ]
    )
    month_effects = np.linalg.lstsq(
        design_matrix, [math.log(row["price"] / row["area"]) for row in connected_facts]
    )[0][5:]
    expected = zip(
        range(202001, 202005),
        map(int, design_matrix[:, 5:].sum(axis=0)),
        100 * np.exp(month_effects - month_effects[0]),
    )
    result_df = queries.town_adjusted_price_index(spark, source_dir)
    assert_same_rows(
        result_df.collect(), [*expected, (202005, 1, None), (202006, 1, None)]
    )


def test_index_is_100_for_single_month(spark, tmp_path):
    assert queries.town_adjusted_price_index(
        spark, write_star(tmp_path, [fact()])
    ).collect() == [(202001, 1, 100.0)]


def test_segments_are_compact_converged_and_ordered_by_price(spark, data_dir):
    towns_pdf = queries.town_market_segments(spark, data_dir).toPandas()
    profiles_sql = """
        SELECT region, city, count(*), median(price / area), median(area)
        FROM fact_offer_snapshot JOIN dim_location USING (location_key)
        WHERE price > 0 AND area > 0 GROUP BY ALL HAVING count(*) >= 5"""
    assert_same_rows(
        towns_pdf.drop(columns="segment").itertuples(index=False),
        to_tuples(run_sql(data_dir, profiles_sql)),
    )

    log_features = np.log(towns_pdf[PROFILE_FEATURES])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(towns_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert towns_pdf.groupby("segment").median_m2.mean().is_monotonic_increasing
    assert (
        squared_distances[towns_pdf.index, towns_pdf.segment - 1].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) + 1 == towns_pdf.segment).mean() >= 0.95


@pytest.mark.parametrize("different", [1, 3, 6])
def test_up_to_k_distinct_profiles_get_one_segment_each(spark, different):
    towns = [
        ("North", f"Town {index}", 5, 1000.0 * min(index, different), 50.0)
        for index in range(1, 40)
    ]
    segments = segment_towns(spark.createDataFrame(towns, PROFILE_SCHEMA), 6).collect()
    assert len(segments) == len(towns) and all(
        row.segment == row.median_m2 / 1000 for row in segments
    )


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("flatstar.models.segments._MOST_ITERATIONS", 1)
    towns = [
        ("North", f"Town {index}", 5 + index, 1000.0 + index**2, 90.0 - index)
        for index in range(40)
    ]
    with pytest.raises(FlatstarError, match="did not settle"):
        segment_towns(spark.createDataFrame(towns, PROFILE_SCHEMA), 6)


@pytest.mark.parametrize("ordinary", [20, 200])
def test_price_model_fits_expensive_offers_and_is_robust_to_outliers(
    spark, warehouse, ordinary
):
    expensive_offer = dict(city_name="Sopot", price=420000.0)
    outliers = [dict(price=1.0), dict(price=3e9, city_name="Hel")]
    model = PriceModel.train(
        staged(spark, *[{}] * ordinary, *[expensive_offer] * 3, *outliers),
        2022,
        warehouse,
    )
    typical_price, high_price = (
        row.predicted_price
        for row in sorted(model.predict(staged(spark, {}, expensive_offer)).collect())
    )
    assert (
        typical_price == pytest.approx(300000, rel=0.01)
        and high_price > 1.15 * typical_price
    )
    assert warehouse.read(TOWN_EFFECTS).count() == 3


def test_high_cardinality_building_type_raises(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(*(dict(offer_type_of_building=f"Type {index}") for index in range(501))),
    )
    with pytest.raises(DataQualityError, match="has 501 values"):
        queries.building_type_model(spark, tmp_path)


def test_price_model_beats_baseline_and_scores_edge_cases_after_reload(
    spark, small_dir, warehouse
):
    predictions = dict(
        queries.asking_price_model(spark, small_dir, warehouse.root).collect()
    )
    held_out_rows = [
        row
        for row in read_parquet_rows(small_dir, STAGED_OFFERS)
        if row["year"] == 2023 and (row["area"] or 0) > 0
    ]
    relative_errors = [
        abs(predictions[row["row_id"]] / row["price"] - 1)
        for row in held_out_rows
        if row["price"] > 0
    ]
    scores = warehouse.read(MODEL_SCORES).first()
    assert len(predictions) == len(held_out_rows)
    assert (
        scores.model == pytest.approx(np.median(relative_errors), rel=0.02)
        and scores.model <= 0.6 * scores.baseline
    )

    edge_case = dict(
        market="barter",
        floor=None,
        offer_type_of_building=None,
        month="n/a",
        population=0,
        year=2023,
    )
    inference_df = staged(
        spark,
        held_out_rows[0] | dict(row_id=1),
        edge_case,
        edge_case | dict(area=1e9),
        edge_case | dict(area=1e-3, year=32767),
    )
    prices = dict(
        PriceModel.load(warehouse)
        .predict(inference_df)
        .select("row_id", "predicted_price")
        .collect()
    )
    assert prices[1] == predictions[held_out_rows[0]["row_id"]]
    assert len(prices) == 4 and all(0 < price < math.inf for price in prices.values())


def test_building_type_model_beats_majority_class_baseline(spark, small_dir, warehouse):
    predictions = {
        row.row_id: row
        for row in queries.building_type_model(
            spark, small_dir, warehouse.root
        ).collect()
    }
    rows = read_parquet_rows(small_dir, STAGED_OFFERS)
    labels = {row["row_id"]: row["offer_type_of_building"] for row in rows}
    unlabelled_ids = {
        row_id for row_id, label in labels.items() if label in (None, "Unknown")
    }
    held_out_ids = {
        row["row_id"] for row in rows if row["year"] == 2023
    } - unlabelled_ids
    assert predictions.keys() == unlabelled_ids | held_out_ids
    assert {
        row_id for row_id, row in predictions.items() if row.is_missing
    } == unlabelled_ids
    assert {row.predicted_type for row in predictions.values()} <= set(
        labels.values()
    ) - {None, "Unknown"}
    scores = warehouse.read(MODEL_SCORES).first()
    assert scores.model == pytest.approx(
        np.mean(
            [
                predictions[row_id].predicted_type == labels[row_id]
                for row_id in held_out_ids
            ]
        )
    )
    assert scores.model >= scores.baseline + 0.1


def test_area_divisors_agree_with_held_out_reviews(spark, data_dir, warehouse):
    predictions = queries.area_scale_model(spark, data_dir, warehouse.root).collect()
    areas = {
        row["row_id"]: row["area"]
        for row in read_parquet_rows(data_dir, STAGED_OFFERS)
        if (row["area"] or 0) > 300
    }
    assert {row.divisor for row in predictions} == {1, 10, 100} and len(
        predictions
    ) == len(areas)
    assert all(
        row.predicted_area == areas[row.row_id] / row.divisor for row in predictions
    )
    scores = warehouse.read(MODEL_SCORES).first()
    assert scores.model >= 0.85 > scores.baseline


@pytest.mark.parametrize(
    ("job", "scrambled"),
    [
        (queries.asking_price_model, dict(price=1.0, price_per_meter=1.0)),
        (queries.building_type_model, dict(offer_type_of_building="Tent")),
        (queries.area_scale_model, {}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, scrambled
):
    rows = read_parquet_rows(small_dir, STAGED_OFFERS)
    reviews = read_parquet_rows(small_dir, AREA_REVIEWS)
    held_out_ids = {row["row_id"] for row in rows if row["year"] == 2023}
    add_parquet_file(
        tmp_path,
        AREA_REVIEWS,
        [
            row | dict(verdict="keep") if row["row_id"] in held_out_ids else row
            for row in reviews
        ],
    )
    for batch in (rows[1::2], rows[::2]):
        add_parquet_file(
            tmp_path,
            STAGED_OFFERS,
            [
                row | scrambled if row["row_id"] in held_out_ids else row
                for row in batch
            ],
        )
    assert_same_rows(
        *(
            job(spark, source_dir).drop("is_missing").collect()
            for source_dir in (small_dir, tmp_path)
        )
    )


def test_models_fall_back_or_raise_without_training_data(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(dict(area=425.0, year=2023), dict(area=4200.0, year=2023, rooms=0)),
    )
    add_parquet_file(tmp_path, AREA_REVIEWS, [])
    assert sorted(queries.area_scale_model(spark, tmp_path).collect()) == [
        (1, 1, 425.0),
        (2, 100, 42.0),
    ]
    for job in (queries.asking_price_model, queries.building_type_model):
        with pytest.raises(DataQualityError, match="to learn from"):
            job(spark, tmp_path)


def test_models_train_on_single_offer(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers({}, dict(year=2023, area=80.0, offer_type_of_building=None)),
    )
    assert queries.building_type_model(spark, tmp_path).collect() == [
        (2, True, "Block")
    ]
    assert_same_rows(
        queries.asking_price_model(spark, tmp_path).collect(), [(2, 600000.0)]
    )


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    anomalies = {
        "price": dict(price=-1.0),
        "stated_rate": dict(price_per_meter=75.0),
        "area": dict(area=400.0, price=3000000.0),
        "rooms": dict(rooms=40),
        "floor": dict(floor=100),
        "place": dict(longitude=54.52, latitude=18.53),
    }
    normal_offers = [{}] * 60 + [
        dict(area=None, floor=None, offer_type_of_building=None)
    ]
    add_parquet_file(
        tmp_path,
        STAGED_OFFERS,
        offers(dict(floor=99, rooms=41), *anomalies.values(), *normal_offers),
    )
    scored_rows = sorted(queries.suspicious_offer_scores(spark, tmp_path).collect())
    assert scored_rows[0].rank == 1
    assert [row.reason for row in scored_rows[1:7]] == list(anomalies) and all(
        1 < row.rank <= 7 for row in scored_rows[1:7]
    )
    assert [(row.rank, row.score, row.reason) for row in scored_rows[7:]] == [
        (8, 0.0, None)
    ] * len(normal_offers)


def test_anomaly_scoring_avoids_partition_skew_for_identical_offers(
    spark, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    offer_columns = {name: F.lit(value) for name, value in offers({})[0].items()} | {
        "row_id": F.col("id")
    }
    scored_df = rank_by_anomaly_score(
        STAGED_OFFERS.conform(
            spark.range(40_000, numPartitions=8).withColumns(offer_columns)
        )
    )
    assert (
        max(
            count
            for _, count in scored_df.groupBy(F.spark_partition_id())
            .agg(F.count("rank"))
            .collect()
        )
        < 20_000
    )
    for path, _ in written_plans:
        assert all(
            pq.read_metadata(file).num_rows < 20_000
            for file in Path(path).glob("*.parquet")
        )
