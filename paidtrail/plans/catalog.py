"""Catalogue of the library's report jobs, for the command line and tests.

Each job is a function of (spark, tables folder) returning a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paidtrail.plans import (acquisition, audience, audits, budget, dashboard, economics, jobs, leads, marts, models,
                             multitouch, sales, sketches)
from paidtrail.sources import ingest
from paidtrail.streaming import reports as streaming

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Job] = {
    # marts
    "last_paid_click_mart": marts.run_last_paid_click_mart,
    "last_paid_click_top10": marts.run_last_paid_click_top10,
    "campaign_daily_mart": marts.run_campaign_daily_mart,
    "attribution_by_day_mart": marts.run_attribution_by_day_mart,
    "campaign_daily_mart_day_grain": marts.run_campaign_daily_mart_day_grain,
    "first_paid_click_mart": marts.run_first_paid_click_mart,
    "campaign_weekly_mart": marts.run_campaign_weekly_mart,
    "top_campaigns_by_revenue": marts.run_top_campaigns_by_revenue,
    "funnel_by_source": marts.run_funnel_by_source,
    # dashboard
    "visitors_total": dashboard.run_visitors_total,
    "visits_by_source": dashboard.run_visits_by_source,
    "visitors_by_day": dashboard.run_visitors_by_day,
    "visitors_by_week_of_month": dashboard.run_visitors_by_week_of_month,
    "visitors_by_weekday": dashboard.run_visitors_by_weekday,
    "leads_total": dashboard.run_leads_total,
    "leads_by_day": dashboard.run_leads_by_day,
    "ad_spend_daily": dashboard.run_ad_spend_daily,
    "campaign_activity_by_day": dashboard.run_campaign_activity_by_day,
    "sales_funnel": dashboard.run_sales_funnel,
    "unit_economics_by_source": dashboard.run_unit_economics_by_source,
    "unit_economics_by_campaign": dashboard.run_unit_economics_by_campaign,
    "conversion_rates": dashboard.run_conversion_rates,
    "days_to_close_p90": dashboard.run_days_to_close_p90,
    "conversion_lag_pairs": dashboard.run_conversion_lag_pairs,
    "lag_deciles": dashboard.run_lag_deciles,
    # economics
    "unit_economics_all_campaigns": economics.run_unit_economics_all_campaigns,
    "unit_economics_by_month_source": economics.run_unit_economics_by_month_source,
    "unit_economics_by_day_source": economics.run_unit_economics_by_day_source,
    "conversion_rates_by_source": economics.run_conversion_rates_by_source,
    "cumulative_spend_revenue_by_day": economics.run_cumulative_spend_revenue_by_day,
    "network_weekly_economics": economics.run_network_weekly_economics,
    "unattributed_spend": economics.run_unattributed_spend,
    "spend_reconciliation_by_source": economics.run_spend_reconciliation_by_source,
    # audits
    "orphan_leads": audits.run_orphan_leads,
    "unattributed_leads": audits.run_unattributed_leads,
    "table_profile": audits.run_table_profile,
    "repeated_rows_report": audits.run_repeated_rows_report,
    "top_visitors_by_visits": audits.run_top_visitors_by_visits,
    "visits_per_visitor_histogram": audits.run_visits_per_visitor_histogram,
    "source_label_map": audits.run_source_label_map,
    "leads_by_status": audits.run_leads_by_status,
    "leads_by_format": audits.run_leads_by_format,
    "spend_by_feed_daily": audits.run_spend_by_feed_daily,
    "spend_anomalies_by_ad": audits.run_spend_anomalies_by_ad,
    "visits_by_hour_weekday": audits.run_visits_by_hour_weekday,
    "new_vs_returning_by_day": audits.run_new_vs_returning_by_day,
    "first_visit_cohort_conversion": audits.run_first_visit_cohort_conversion,
    # single leads and status changes
    "last_paid_click_per_lead": leads.run_last_paid_click_per_lead,
    "conversion_paths": leads.run_conversion_paths,
    "landing_page_conversion": leads.run_landing_page_conversion,
    "lead_status_history": leads.run_lead_status_history,
    "lead_time_to_close": leads.run_lead_time_to_close,
    # what ad spend brings back
    "ad_spend_payback": budget.run_ad_spend_payback,
    "budget_response_by_source": budget.run_budget_response_by_source,
    "spend_organic_correlation": budget.run_spend_organic_correlation,
    "utm_key_mismatches": budget.run_utm_key_mismatches,
    # sales work, lead costs and audiences
    "leads_in_status_by_day": sales.run_leads_in_status_by_day,
    "open_pipeline_forecast": sales.run_open_pipeline_forecast,
    "export_sales_to_ad_networks": sales.run_export_sales_to_ad_networks,
    "lead_acquisition_cost": acquisition.run_lead_acquisition_cost,
    "campaign_audience_overlap": audience.run_campaign_audience_overlap,
    "lead_probability_curve": audience.run_lead_probability_curve,
    "revenue_per_visitor_interval": audience.run_revenue_per_visitor_interval,
    # ingestion, exports and batch jobs
    "ingest_visits": ingest.run_ingest_visits,
    "ingest_leads": ingest.run_ingest_leads,
    "ingest_ad_spend": ingest.run_ingest_ad_spend,
    "export_visitor_mart_csv": jobs.run_export_visitor_mart_csv,
    "export_campaign_mart_csv": jobs.run_export_campaign_mart_csv,
    "refresh_dashboard": jobs.run_refresh_dashboard,
    "rebuild_marts_resumable": jobs.run_rebuild_marts_resumable,
    # sketches
    "approx_visitors_total": sketches.run_approx_visitors_total,
    "approx_visitors_by_day": sketches.run_approx_visitors_by_day,
    "approx_days_to_close_p90": sketches.run_approx_days_to_close_p90,
    # streaming
    "stream_last_paid_click": streaming.run_stream_last_paid_click,
    "stream_visitors_by_day": streaming.run_stream_visitors_by_day,
    "stream_campaign_activity_by_day": streaming.run_stream_campaign_activity_by_day,
    "stream_leads_by_day": streaming.run_stream_leads_by_day,
    "stream_ad_spend_daily": streaming.run_stream_ad_spend_daily,
    "linear_attribution_by_campaign": multitouch.run_linear_attribution_by_campaign,
    "conversion_path_lengths": multitouch.run_conversion_path_lengths,
    "position_based_attribution_by_campaign": multitouch.run_position_based_attribution_by_campaign,
    "time_decay_attribution_by_campaign": multitouch.run_time_decay_attribution_by_campaign,
    "shapley_channel_attribution": multitouch.run_shapley_channel_attribution,
    "markov_chain_attribution": multitouch.run_markov_chain_attribution,
    "attribution_model_comparison": multitouch.run_attribution_model_comparison,
    "lead_purchase_propensity": models.run_lead_purchase_propensity,
    "daily_visitors_forecast": models.run_daily_visitors_forecast,
}
