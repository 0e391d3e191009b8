"""Whole jobs, from the stored tables in one folder to a result DataFrame.

Every function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns the job's result,
lazily: nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.conform import conform_keyword_stats, conform_product_stats
from tidewater.operators import baskets as B
from tidewater.operators import changes as C
from tidewater.operators import history as H
from tidewater.operators import logs as L
from tidewater.operators import metrics as M
from tidewater.operators import orders as O
from tidewater.operators import reports as R
from tidewater.operators import rules as RU
from tidewater.operators import summaries as S
from tidewater.operators import visitors as V
from tidewater.operators import visits as VI
from tidewater.plans.dashboard import dashboard_refresh as _dashboard
from tidewater.sources.tables import read_table

# Search the rule editor's list page runs by default.
RULE_SEARCH_COLUMN = "source_table"
RULE_SEARCH_KEYWORD = " Info "


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ------------------------------------------------------------------ app logs


def app_log_split(spark, folder):
    return L.app_log_split(_t(spark, folder, "app_log"))


def log_rejects(spark, folder):
    return L.log_rejects(_t(spark, folder, "app_log"))


def _pages(spark, folder):
    return L.page_rows(_t(spark, folder, "app_log"))


def daily_unique_visitors(spark, folder):
    return V.daily_unique_visitors(_pages(spark, folder))


def daily_visitors_by_channel(spark, folder):
    return V.daily_visitors_by_channel(_pages(spark, folder))


def new_devices_daily(spark, folder):
    return V.new_devices_daily(L.valid_records(_t(spark, folder, "app_log"))).select("dt", "ch", "new_devices")


def error_codes_daily(spark, folder):
    return V.error_codes_daily(L.valid_records(_t(spark, folder, "app_log")))


def start_loading_daily(spark, folder):
    return V.start_loading_daily(L.valid_records(_t(spark, folder, "app_log")))


def bounces(spark, folder):
    return V.bounces(_pages(spark, folder))


def visits(spark, folder):
    return VI.visits(_pages(spark, folder))


def display_clicks(spark, folder):
    return VI.display_clicks(_pages(spark, folder))


def device_retention(spark, folder):
    return VI.device_retention(L.valid_records(_t(spark, folder, "app_log")))


def conversion_funnel(spark, folder):
    return V.conversion_funnel(_pages(spark, folder))


def approx_daily_uv(spark, folder):
    return V.approx_daily_uv(L.valid_records(_t(spark, folder, "app_log")))


def approx_page_duration_quantiles(spark, folder):
    return V.approx_page_duration_quantiles(_pages(spark, folder))


def log_archive(spark, folder):
    """Distinct raw lines with their UTC arrival day, as archived."""
    from tidewater.sources.archive import archive_rows

    return archive_rows(_t(spark, folder, "app_log"))


def http_feed_ingest(spark, folder):
    from tidewater.sources.http_feed import unwrap_polls

    return unwrap_polls(_t(spark, folder, "http_polls")).records


def http_feed_rejects(spark, folder):
    """Polls that yield no records, with the reason: bad status, empty body,
    not JSON, a scalar, or a list holding something other than records."""
    from tidewater.sources.http_feed import unwrap_polls

    return unwrap_polls(_t(spark, folder, "http_polls")).rejects


# ------------------------------------------------------------------ metrics


def metric_events(spark, folder):
    return M.metric_events(_t(spark, folder, "app_log"))


def metric_totals(spark, folder):
    return M.metric_totals(M.metric_events(_t(spark, folder, "app_log")))


def metric_windows(spark, folder):
    return M.metric_windows(M.metric_events(_t(spark, folder, "app_log"), with_time=True))


def page_views_hourly(spark, folder):
    return M.page_views_hourly(M.metric_events(_t(spark, folder, "app_log"), with_time=True))


# ------------------------------------------------------------------ changes


def change_routing(spark, folder):
    return C.change_routing(_t(spark, folder, "db_changes"), _t(spark, folder, "route_rules"))


def change_rejects(spark, folder):
    return C.change_rejects(_t(spark, folder, "db_changes"))


def unrouted_changes(spark, folder):
    return C.unrouted_changes(_t(spark, folder, "db_changes"), _t(spark, folder, "route_rules"))


def dimension_upsert(spark, folder):
    return C.dimension_upsert(_t(spark, folder, "db_changes"), _t(spark, folder, "route_rules"))


def dimension_history(spark, folder):
    return H.dimension_history(_t(spark, folder, "db_changes"), _t(spark, folder, "route_rules"))


def dimension_rejects(spark, folder):
    """Routed dimension changes left out of the upsert because their key is missing."""
    return C.dimension_rejects(_t(spark, folder, "db_changes"), _t(spark, folder, "route_rules"))


def dimension_table_specs(spark, folder):
    return C.dimension_specs_ok(_t(spark, folder, "route_rules"))


def rules_normalize(spark, folder):
    return RU.rules_normalize(_t(spark, folder, "route_rules"))


def rule_edit_apply(spark, folder):
    return RU.apply_rule_edits(spark, _t(spark, folder, "route_rules"), _t(spark, folder, "rule_edits"))


def rule_search(spark, folder):
    return RU.rule_search(_t(spark, folder, "route_rules"), RULE_SEARCH_COLUMN, RULE_SEARCH_KEYWORD)


def order_latest(spark, folder):
    return O.order_latest(_t(spark, folder, "db_changes"))


def gmv(spark, folder):
    return O.gmv(O.order_latest(_t(spark, folder, "db_changes")))


def order_reconcile(spark, folder):
    return O.order_reconcile(_t(spark, folder, "db_changes"))


def order_status_flow(spark, folder):
    return H.order_status_flow(_t(spark, folder, "db_changes"))


def bought_together(spark, folder):
    return B.bought_together(_t(spark, folder, "db_changes"))


def sales_by_source(spark, folder):
    return B.sales_by_source(_t(spark, folder, "app_log"), O.order_wide(_t(spark, folder, "db_changes")))


def order_wide(spark, folder):
    return O.order_wide(_t(spark, folder, "db_changes"))


def payment_wide(spark, folder):
    ch = _t(spark, folder, "db_changes")
    return O.payment_wide(O.payments(ch), O.order_wide(ch))


def dim_enrich(spark, folder):
    routed = C.route(C.valid_changes(_t(spark, folder, "db_changes")), _t(spark, folder, "route_rules"))
    return O.dim_enrich(routed, _t(spark, folder, "provinces"))


# ------------------------------------------------------------------ summaries built here


def build_visitor_stats(spark, folder):
    return S.visitor_stats(_t(spark, folder, "app_log"))


def build_product_stats(spark, folder):
    return S.product_stats(_t(spark, folder, "app_log"), _t(spark, folder, "db_changes"))


def build_province_stats(spark, folder):
    return S.province_stats(O.order_wide(_t(spark, folder, "db_changes")), _t(spark, folder, "provinces"))


def build_keyword_stats(spark, folder):
    return S.keyword_stats(_t(spark, folder, "app_log"))


# ------------------------------------------------------------------ reports over loaded summaries


def visitor_total(spark, folder):
    return R.visitor_total(_t(spark, folder, "visitor_stats"))


def visitor_kpis(spark, folder):
    return R.visitor_kpis(_t(spark, folder, "visitor_stats"))


def visitor_kpis_by_channel(spark, folder):
    return R.visitor_kpis(_t(spark, folder, "visitor_stats"), by=["ch"])


def visitor_recent(spark, folder):
    return R.visitor_recent(_t(spark, folder, "visitor_stats"))


def product_recent(spark, folder):
    return R.product_recent(_t(spark, folder, "product_stats"))


def product_top(spark, folder):
    return R.product_top(_t(spark, folder, "product_stats"))


def product_amount_rank(spark, folder):
    return R.product_amount_rank(_t(spark, folder, "product_stats"))


def product_behaviour(spark, folder):
    return R.product_behaviour(_t(spark, folder, "product_stats"))


def province_top(spark, folder):
    return R.province_top(_t(spark, folder, "province_stats"))


def province_rank(spark, folder):
    return R.province_rank(_t(spark, folder, "province_stats"))


def region_names_clean(spark, folder):
    return R.region_names_clean(_t(spark, folder, "province_stats"))


def keyword_top(spark, folder):
    return R.keyword_top(_t(spark, folder, "keyword_stats"))


def keyword_rank(spark, folder):
    return R.keyword_top(_t(spark, folder, "keyword_stats"), 10)


def keyword_source_share(spark, folder):
    return R.keyword_source_share(_t(spark, folder, "keyword_stats"))


def stats_conform(spark, folder):
    return conform_product_stats(_t(spark, folder, "product_stats"))


def keyword_stats_conform(spark, folder):
    return conform_keyword_stats(_t(spark, folder, "keyword_stats"))


def dashboard_refresh(spark, folder):
    return _dashboard(
        _t(spark, folder, "visitor_stats"),
        _t(spark, folder, "product_stats"),
        _t(spark, folder, "province_stats"),
        _t(spark, folder, "keyword_stats"),
    )


# ------------------------------------------------------------------ reports end to end from raw input


def visitor_kpis_from_logs(spark, folder):
    return R.visitor_kpis(S.visitor_stats(_t(spark, folder, "app_log")), by=["ch"])


def keyword_report_from_logs(spark, folder):
    return R.keyword_top(S.keyword_stats(_t(spark, folder, "app_log")), 10)


def province_report_from_changes(spark, folder):
    built = S.province_stats(O.order_wide(_t(spark, folder, "db_changes")), _t(spark, folder, "provinces"))
    return R.province_rank(built)


def product_report_from_raw(spark, folder):
    built = S.product_stats(_t(spark, folder, "app_log"), _t(spark, folder, "db_changes"))
    ranked = R.product_amount_rank(built.withColumn("sku_name", F.lit(None).cast("string")))
    return ranked.select("sku_id", "click_ct", "order_ct", "order_amount")
