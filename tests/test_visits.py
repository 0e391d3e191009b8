"""Visits and display clicks do not depend on how a device's time is cut."""

from __future__ import annotations

import pytest

from compare import assert_matches
from tidewater.operators import visits as V
from tidewater.operators.logs import page_rows
from tidewater.operators.visitors import bounces
from tidewater.plans import queries as q
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("block_ms", [7_000, 1_800_000, 10**13])
def test_visits_are_the_same_for_any_block(spark, small_dir, block_ms):
    pages = page_rows(read_table(spark, small_dir, "app_log"))
    assert_matches(V.visits(pages, block_ms=block_ms), small_dir, "visits")


def test_visits_hold_every_page_and_the_bounces(spark, mid_dir):
    pages = page_rows(read_table(spark, mid_dir, "app_log"))
    entries = {r.seq for r in pages.filter(V.is_visit_entry(pages.last_page_id)).select("seq").collect()}
    found = V.visits(pages).select("seq", "pages").collect()
    assert sum(r.pages for r in found) == pages.count()
    assert {r.seq for r in found if r.pages == 1} & entries == {r.seq for r in bounces(pages).select("seq").collect()}


@pytest.mark.parametrize("name", ["display_clicks", "device_retention", "order_reconcile"])
def test_larger_tables_match_the_reference(spark, mid_dir, name):
    assert_matches(getattr(q, name)(spark, mid_dir), mid_dir, name)
