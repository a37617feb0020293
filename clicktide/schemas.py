"""Input table schemas and key column definitions."""

RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, arrived_at timestamp,"
    " record_key string, payload string"
)
LOGGED_CLICK_SCHEMA = (
    "clicked_at timestamp, ip string, user_id string, ad_id string, province string,"
    " city string, arrived_at timestamp"
)
CLICK_SCHEMA = "click_ms bigint, ip string, user_id string, ad_id string, province string, city string"
REVIEW_SCHEMA = (
    "review_id bigint, user_id string, is_fraud boolean, reviewed_at timestamp"
)

ARCHIVE_SCHEMAS = {
    "click_backlog": RECORD_SCHEMA,
    "click_feed": RECORD_SCHEMA,
    "click_log": LOGGED_CLICK_SCHEMA,
    "fraud_reviews": REVIEW_SCHEMA,
    "offset_commits": (
        "consumer_group string, topic string, partition_id bigint, next_offset bigint,"
        " committed_at timestamp"
    ),
    "province_cities": "province string, city string",
    "stored_ad_counts": (
        "click_day string, ad_id string, province string, city string, click_count bigint"
    ),
    "stored_ad_trend": (
        "click_day string, click_hour string, click_minute string, ad_id string,"
        " click_count bigint"
    ),
    "stored_top_ads": "click_day string, ad_id string, province string, click_count bigint",
    "stored_user_clicks": (
        "click_day string, ip string, user_id string, ad_id string, province string,"
        " city string, click_count bigint"
    ),
    "user_blacklist": "user_id string",
}

TOPIC_PARTITION_KEY = ("topic", "partition_id")
RECORD_ID_COLUMNS = (*TOPIC_PARTITION_KEY, "record_offset")
CLICK_TEXT_COLUMNS = ("ip", "user_id", "ad_id", "province", "city")

# Deduplication key for clicks. The column order matches the field order of a record.
CLICK_KEY = ("click_ms", *CLICK_TEXT_COLUMNS)

# The daily click limit applies per user and ad.
USER_AD_DAY_KEY = ("click_day", "user_id", "ad_id")
