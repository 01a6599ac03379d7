"""Evaluate the ML jobs on held-out rows and on degenerate or empty training data."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from taplake.plans import geography, predictions
from taplake.plans.sql_parts import (
    LATEST_DATE,
    LATEST_SNAPSHOT,
    HAS_VALID_COORDINATES,
    latest_rows_sql,
)
from taplake.schema import BREWERY_TYPES
from tests.support import (
    assert_rows,
    bag,
    bronze,
    make_df,
    landed,
    record,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_held_out(row):
    return (row["id"] or "").startswith(tuple("0123"))


def write_positions(data_dir, positions):
    rows = [
        record(str(n), longitude=longitude, latitude=latitude)
        for n, (longitude, latitude) in enumerate(positions)
    ]
    return write_tables(data_dir, bronze_breweries=bronze(rows))


def assert_good_regions(spark, data_dir):
    sql = f"select id, longitude, latitude from bronze_breweries where status <> 'deleted' and {HAS_VALID_COORDINATES}"
    geocoded = run_sql(sql, data_dir).to_pandas()
    regions = geography.virtual_regions(spark, data_dir).toPandas()
    assert sorted(regions.id) == sorted(geocoded.id)
    if geocoded.empty:
        return
    pdf = regions.merge(geocoded)
    longitude = np.radians(pdf.longitude)
    latitude = np.radians(pdf.latitude)
    radius = np.cos(latitude)
    points = np.column_stack(
        [radius * np.cos(longitude), radius * np.sin(longitude), np.sin(latitude)]
    )
    centroids = (
        pdf[["region_no", "centre_x", "centre_y", "centre_z"]]
        .drop_duplicates()
        .sort_values("region_no")
    )
    assert list(centroids.region_no) == list(
        range(min(8, len(np.unique(points, axis=0))))
    )

    distances = np.linalg.norm(points[:, None] - centroids.to_numpy()[:, 1:], axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.region_no]
    clusters = [
        points[indices] for indices in pdf.groupby("region_no").indices.values()
    ]
    within_cluster_sse = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (assigned_distances**2).sum() <= 0.3 * points.var(axis=0).sum() * len(
        points
    ) + 1e-20
    assert (assigned_distances**2).sum() * 0.99 <= within_cluster_sse + 1e-20


def test_region_clustering_converges(spark, data_dir):
    assert_good_regions(spark, data_dir)


@pytest.mark.parametrize(
    "positions",
    [
        [(10.1, 20.2)] * 7,
        [(10.1, 20.2)] * 30 + [(10.1001, 20.2), (-179.0, 3.3)] * 3,
        [(10 + n % 9 / 1000, 20 + n % 7 / 1000) for n in range(200)],
        [(0.0, 0.0)] * 300
        + [
            (n * 137.5 % 360 - 180, np.degrees(np.arcsin(n / 300 - 1)))
            for n in range(600)
        ],
    ],
    ids=["one place", "three places", "one street", "a hot spot on an even globe"],
)
def test_region_clustering_handles_degenerate_and_skewed_inputs(
    spark, tmp_path, positions
):
    assert_good_regions(spark, write_positions(tmp_path, positions))


def test_new_rows_are_assigned_to_stored_centroids(spark, tmp_path, lake):
    regions_df = geography.virtual_regions(
        spark, write_positions(tmp_path / "in", [(179.0, 0.0), (-90.0, 0.0)]), lake.root
    )
    antimeridian_df = make_df(
        spark, [("0", -179.0, 1.0)], "id string, longitude double, latitude double"
    )
    assigned_df = geography.assign_regions(
        antimeridian_df, lake.path("models/region_centres")
    )
    assert bag(assigned_df) == bag(regions_df.where("id = '0'"))


def test_type_suggestions_are_valid_for_all_rows_and_beat_majority_baseline(
    spark, data_dir
):
    pdf = predictions.type_suggestions(spark, data_dir).toPandas()
    expected_splits = {
        row["id"]: (
            ("test" if is_held_out(row) else "train")
            if row["brewery_type"] in BREWERY_TYPES
            else "unlabelled"
        )
        for row in read_table_rows(data_dir, "bronze_breweries")
    }
    assert (
        len(pdf) == len(expected_splits)
        and dict(zip(pdf.id, pdf.split)) == expected_splits
    )
    assert (
        pdf.suggested_type.isin(BREWERY_TYPES).all()
        and pdf.confidence.between(0, 1).all()
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    if len(train) >= 1_000:
        baseline_accuracy = (test.brewery_type == train.brewery_type.mode()[0]).mean()
        assert (
            test.brewery_type == test.suggested_type
        ).mean() >= baseline_accuracy + 0.15


def test_country_suggestions_use_only_training_labels_and_coordinates(spark, data_dir):
    geocoded = run_sql(
        f"select id, longitude, latitude from bronze_breweries where {HAS_VALID_COORDINATES}",
        data_dir,
    ).to_pandas()
    pdf = (
        geography.country_from_position(spark, data_dir)
        .toPandas()
        .merge(geocoded, validate="1:1")
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert len(pdf) == len(geocoded) and pdf.suggested_country.isin(train.country).all()
    assert (
        pdf.groupby(["longitude", "latitude"]).suggested_country.nunique() == 1
    ).all()
    if len(train) >= 500:
        assert (test.country == test.suggested_country).mean() >= 0.95


def test_suggested_country_is_null_without_training_data(spark, tmp_path):
    suggestions_df = geography.country_from_position(
        spark, write_positions(tmp_path, [(1.0, 2.0)])
    )
    assert_rows(suggestions_df, [("0", "Aland", "unlabelled", None)])


def test_held_out_labels_do_not_leak_into_suggestions(spark, sample_dir, tmp_path):
    regions = read_table_rows(sample_dir, "country_regions")
    fake_labels = {"brewery_type": "bar", "country": regions[0]["country"]}
    rows = [
        row | fake_labels if is_held_out(row) else row
        for row in read_table_rows(sample_dir, "bronze_breweries")
    ]
    relabelled_dir = write_tables(
        tmp_path, bronze_breweries=rows, country_regions=regions
    )
    for job, columns in [
        (predictions.type_suggestions, ["id", "suggested_type", "confidence"]),
        (geography.country_from_position, ["id", "suggested_country"]),
    ]:
        assert bag(job(spark, relabelled_dir).select(columns)) == bag(
            job(spark, sample_dir).select(columns)
        )


def test_delisting_risk_scores_every_brewery_in_active_feeds(spark, data_dir):
    first_snapshot = latest_rows_sql(
        "landing_records",
        where="snapshot_date = (select min(snapshot_date) from landing_records)",
    )
    sql = f"""select id, if(id[1] in ('0', '1', '2', '3'), 'test', 'train'),
                     id not in (select id from {LATEST_SNAPSHOT})
              from {first_snapshot} where feed_id in (select feed_id from landing_records where snapshot_date = {LATEST_DATE})"""
    scores = predictions.delisting_risk(spark, data_dir).toArrow()
    assert bag(scores.drop_columns("risk")) == bag(run_sql(sql, data_dir))
    assert all(0 <= risk <= 1 for risk in scores["risk"].to_pylist())


def test_delisting_risk_meets_minimum_held_out_auc(spark, large_sample_dir):
    test = (
        predictions.delisting_risk(spark, large_sample_dir)
        .where("split = 'test'")
        .toPandas()
    )
    pairwise_signs = np.sign(
        test.risk[test.vanished].to_numpy()[:, None]
        - test.risk[~test.vanished].to_numpy()
    )
    assert min(pairwise_signs.shape) >= 200 and (pairwise_signs.mean() + 1) / 2 >= 0.6


def test_held_out_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    first_snapshot = [
        record(f"{n % 8}-{n}", brewery_type=BREWERY_TYPES[n % 3]) for n in range(90)
    ]
    retained = [row for n, row in enumerate(first_snapshot) if n % 3 or n % 5 == 0]
    risks = []
    for i, last_snapshot in enumerate(
        [retained, [row for row in retained if not is_held_out(row)]]
    ):
        data_dir = write_tables(
            tmp_path / str(i), landing_records=landed(first_snapshot, last_snapshot)
        )
        risks.append(
            dict(
                predictions.delisting_risk(spark, data_dir)
                .select("id", "risk")
                .collect()
            )
        )
    assert (
        risks[0] == pytest.approx(risks[1]) and risks[0]["0-0"] > 0.5 > risks[0]["1-1"]
    )


def test_country_model_is_accurate_with_500_training_rows(
    spark, large_sample_dir, tmp_path
):
    regions = read_table_rows(large_sample_dir, "country_regions")
    sql = f"from bronze_breweries semi join country_regions using (country) where {HAS_VALID_COORDINATES} order by md5(id)"
    rows = run_sql(sql, large_sample_dir).to_pylist()
    sampled_rows = [row for row in rows if not is_held_out(row)][:500] + list(
        filter(is_held_out, rows)
    )
    data_dir = write_tables(
        tmp_path, bronze_breweries=sampled_rows, country_regions=regions
    )
    test = (
        geography.country_from_position(spark, data_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert (test.country == test.suggested_country).mean() >= 0.9
