"""Key columns and DDL schemas of the tables that the library reads and writes."""

IDS = ("campaign_id", "line_item_id", "creative_id")
LINE_ITEM_KEY = ("site", "campaign_id", "line_item_id")
CREATIVE_KEY = ("site", *IDS)
HOUR_KEY = ("ds", "hour", *CREATIVE_KEY)
COUNTS = ("n_prints", "n_clicks", "n_conversions")
FACT_COLUMNS = (*HOUR_KEY, "sample_type", *COUNTS, "strategy")
RELEASE_KEY = ("artifact_name", "version", "site", "published_at")

CREATIVE_KEY_DDL = (
    "site STRING, campaign_id BIGINT, line_item_id BIGINT, creative_id BIGINT"
)

AD_LOG = """
    id STRING, ds DATE, site STRING, event STRING, path STRING, server_timestamp STRING,
    user STRUCT<user_id: STRING>, device STRUCT<user_agent: STRING>, event_data STRING
"""

CAMPAIGNS = "campaign_id BIGINT, campaign_type STRING, goal STRING"

EVENTS = """
    kind STRING, id STRING, ds DATE, hour STRING, site STRING, ts TIMESTAMP,
    print_id STRING, user_id STRING, order_id STRING,
    campaign_id BIGINT, line_item_id BIGINT, creative_id BIGINT
"""

HOURLY_CLICKS = f"ds DATE, hour STRING, {CREATIVE_KEY_DDL}, sample_type STRING, n_prints BIGINT, n_clicks BIGINT"

HOURLY_COUNTS = f"{HOURLY_CLICKS}, n_conversions BIGINT, strategy STRING"

INGEST_MARKS = "site STRING, ds_hour STRING"

LEGACY_HOURLY = """
    cday DATE, chour BIGINT, content_source STRING,
    campaign_id BIGINT, line_item_id BIGINT, creative_id BIGINT, n_clicks BIGINT, n_prints BIGINT
"""

# One element of the JSON array that the bidder loads. The bidder expects `line_item`, not `line_item_id`.
CAMPAIGN_TREE = """
    campaign_id BIGINT,
    line_items ARRAY<STRUCT<
        line_item: BIGINT,
        creatives: ARRAY<STRUCT<creative_id: BIGINT, alpha: DOUBLE, beta: DOUBLE>>,
        default: STRUCT<alpha: DOUBLE, beta: DOUBLE>,
        epsilon: DOUBLE
    >>
"""

ARTIFACT_LINES = "artifact_name STRING, version STRING, site STRING, published_at TIMESTAMP, body STRING"

QUALITY_AUDIT = """
    execution_date DATE, process STRING, success BOOLEAN,
    success_statistics STRUCT<
        evaluated_expectations: BIGINT,
        successful_expectations: BIGINT,
        unsuccessful_expectations: BIGINT,
        success_percent: DOUBLE
    >,
    expectations ARRAY<STRUCT<type: STRING, success: BOOLEAN, args: STRING>>,
    site STRING
"""
