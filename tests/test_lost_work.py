"""Tests that results stay correct when simulated executor loss drops shuffle outputs and cached blocks mid-job."""

from __future__ import annotations

import pytest

from flightloom.models.network import knock_on_delay_roots
from flightloom.plans import features, feeds, sql, star
from tests.support import assert_matches_sql, losing_work, rows


def test_sliced_groups_match_sql_under_executor_loss(spark, awkward_dir):
    with losing_work(spark):
        roots_df = knock_on_delay_roots(
            star.stg_flights(spark, awkward_dir), max_rows=15
        )
        assert_matches_sql(
            roots_df, sql.load_statement("knock_on_delay_roots"), awkward_dir
        )


def test_sampling_is_deterministic_under_executor_loss(spark, awkward_dir):
    with losing_work(spark):
        sample_with_faults = rows(feeds.fixed_size_sample(spark, awkward_dir, size=500))
    assert sample_with_faults == rows(
        feeds.fixed_size_sample(spark, awkward_dir, size=500)
    )
