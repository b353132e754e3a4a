"""Re-export all jobs under a single import: ``from shelflift import jobs``."""

from shelflift.plans.attribution.paths import (
    lookback_last_touch,
    lookback_linear_attribution,
    markov_attribution,
)
from shelflift.plans.attribution.refresh import attribution_refresh
from shelflift.plans.campaigns.audiences import (
    approx_campaign_reach,
    approx_top_products,
    campaign_overlap,
)
from shelflift.plans.campaigns.delivery import campaign_delivery_report
from shelflift.plans.campaigns.returns import (
    campaign_daily_return,
    campaign_margin_return,
    new_to_brand,
    roas_cube,
)
from shelflift.plans.campaigns.schedule import (
    active_campaigns,
    campaign_flights,
    tag_exposure,
)
from shelflift.plans.daily import daily_measurement_run
from shelflift.plans.ingest.csv_deliveries import (
    csv_file_audit,
    customer_csv_ingest,
    product_csv_load,
    purchase_csv_ingest,
)
from shelflift.plans.ingest.feeds import conform_purchase_feed
from shelflift.plans.lift.adjusted import (
    bootstrap_lift_interval,
    propensity_weighted_lift,
    raked_aov_lift,
)
from shelflift.plans.lift.by_segment import segment_aov_lift, segment_chi_square
from shelflift.plans.lift.holdout import holdout_lift_report
from shelflift.plans.lift.over_time import (
    campaign_sales_lift,
    campaign_welch_tests,
    weekly_lift_trend,
)
from shelflift.plans.models.baselines import classification_report, roc_auc
from shelflift.plans.models.scoring import boosted_batch_scoring
from shelflift.plans.models.targeting import customer_conversion_ranking
from shelflift.plans.quality.audits import (
    exposure_consistency_check,
    exposure_profile,
    late_arrival_report,
    price_audit,
    priced_purchases,
)
from shelflift.plans.quality.constraint_checks import (
    domain_check,
    duplicate_key_check,
    foreign_key_check,
    null_check,
)
from shelflift.plans.quality.gate import input_gate
from shelflift.plans.warehouse.batched_load import fact_load_resume
from shelflift.plans.warehouse.previews import (
    purchase_calendar,
    purchase_keys,
    purchase_numbers,
)
from shelflift.plans.warehouse.sql_access import warehouse_sql_access
from shelflift.streaming.attribution import (
    stream_campaign_daily_revenue,
    stream_linear_mta,
)
from shelflift.streaming.ingest import stream_fact_ingest, stream_feed_upsert
from shelflift.streaming.monitors import stream_exposure_share, stream_lift_monitor
from shelflift.streaming.scoring import stream_exposure_scoring
from shelflift.streaming.verification import stream_exposure_verification

__all__ = [
    "active_campaigns",
    "approx_campaign_reach",
    "approx_top_products",
    "attribution_refresh",
    "boosted_batch_scoring",
    "bootstrap_lift_interval",
    "campaign_daily_return",
    "campaign_delivery_report",
    "campaign_flights",
    "campaign_margin_return",
    "campaign_overlap",
    "campaign_sales_lift",
    "campaign_welch_tests",
    "classification_report",
    "conform_purchase_feed",
    "csv_file_audit",
    "customer_conversion_ranking",
    "customer_csv_ingest",
    "daily_measurement_run",
    "domain_check",
    "duplicate_key_check",
    "exposure_consistency_check",
    "exposure_profile",
    "fact_load_resume",
    "foreign_key_check",
    "holdout_lift_report",
    "input_gate",
    "late_arrival_report",
    "lookback_last_touch",
    "lookback_linear_attribution",
    "markov_attribution",
    "new_to_brand",
    "null_check",
    "price_audit",
    "priced_purchases",
    "product_csv_load",
    "propensity_weighted_lift",
    "purchase_calendar",
    "purchase_csv_ingest",
    "purchase_keys",
    "purchase_numbers",
    "raked_aov_lift",
    "roas_cube",
    "roc_auc",
    "segment_aov_lift",
    "segment_chi_square",
    "stream_campaign_daily_revenue",
    "stream_exposure_scoring",
    "stream_exposure_share",
    "stream_exposure_verification",
    "stream_fact_ingest",
    "stream_feed_upsert",
    "stream_lift_monitor",
    "stream_linear_mta",
    "tag_exposure",
    "warehouse_sql_access",
    "weekly_lift_trend",
]
