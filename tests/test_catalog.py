"""Tests for reading from catalog databases and registering SQL views."""

import pytest

from floorgauge.plans.facts import oee_transform, open_star
from floorgauge.sources.catalog import create_views, save_bucketed
from floorgauge.sources.tables import open_tables
from tests.compare import assert_same_rows


def test_bucketed_logs_produce_same_oee_without_shuffle(
    spark, awkward, tmp_path, capsys
):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    oee_df = oee_transform(spark, save_bucketed(spark, awkward, "bucketed", buckets=4))
    oee_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(oee_df, oee_transform(spark, awkward))


def test_star_schema_can_be_queried_in_sql(spark, example):
    session = spark.newSession()
    create_views(open_star(session, example))
    weekend_count_df = session.sql(
        "SELECT count(*) FROM fact_oee_summary JOIN dim_date USING (date_key) WHERE is_weekend"
    )
    assert weekend_count_df.first()[0] == 7


def test_open_tables_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, tmp_path)
