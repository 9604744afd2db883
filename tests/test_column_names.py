"""Workflows on tables whose columns have other names."""

from __future__ import annotations

from fitloom.plans import listings, passengers, visits
from fitloom.session import read_table


def renamed(df):
    return df.withColumnsRenamed({c: f"my_{c}" for c in df.columns})


def test_survival_workflow_takes_column_names(spark, root):
    mine = renamed(read_table(spark, root, "voyage_passengers"))
    run = passengers.survival_workflow(
        mine, key="my_passenger_id", label="my_survived", features=[f"my_{c}" for c in passengers.FEATURES],
        categories=["my_sex", "my_embarked"], required=["my_name"],
    )
    usual = passengers.survival_workflow(read_table(spark, root, "voyage_passengers")).scored
    joined = run.scored.join(usual, run.scored["my_passenger_id"] == usual["passenger_id"])
    assert run.scored.count() == usual.count() == joined.where(run.scored["prediction"] == usual["prediction"]).count()


def test_click_workflow_takes_column_names(spark, root):
    mine = renamed(read_table(spark, root, "ad_visits"))
    run = visits.click_workflow(
        mine, "my_country", key="my_visit_id", label="my_clicked", visited_at="my_visited_at",
        measures=[f"my_{c}" for c in visits.VISIT_FEATURES], flag="my_male",
    )
    usual = visits.click_workflow(read_table(spark, root, "ad_visits")).scored
    assert run.scored.columns == ["my_visit_id", "my_country", "label", "probability", "prediction"]
    classes = lambda df: {r["prediction"]: r["count"] for r in df.groupBy("prediction").count().collect()}
    assert classes(run.scored) == classes(usual)


def test_ridge_workflow_takes_column_names_and_shows_a_row(spark, root):
    features = [f"my_{c}" for c in listings.TUNING_FEATURES]
    run = listings.ridge_workflow(renamed(read_table(spark, root, "home_listings")), "my_listing_id", "my_price", features)
    usual = {r["reg_param"]: r["r2"] for r in listings.listing_ridge_tuning(spark, root).collect()}
    assert {c.params["reg_param"]: round(c.metric, 9) for c in run.candidates} == {k: round(v, 9) for k, v in usual.items()}
    assert {r["name"] for r in run.example.collect()} == {"my_price", *features}
    assert run.predictions().count() == run.test.count()
