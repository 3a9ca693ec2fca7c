"""Business constants shared by the jobs.

The defaults follow the warehouse's original configuration: ten-second
summary windows at local time UTC+8, a five-second order/line join range,
fifteen minutes for payments, ten seconds for bounces and outages.
"""

# Local wall-clock zone of every text time: Asia/Shanghai, UTC+8, no daylight saving.
LOCAL_OFFSET_MS = 8 * 3600 * 1000
LOCAL_ZONE = "Asia/Shanghai"

DAY_MS = 86_400_000
SUMMARY_WINDOW_MS = 10_000

# Interval joins: an order line lies within +-5 s of its order; a payment
# follows its order by at most 15 minutes (and may precede it by 5 s).
ORDER_LINE_BEFORE_MS = 5_000
ORDER_LINE_AFTER_MS = 5_000
PAYMENT_ORDER_BEFORE_MS = 15 * 60 * 1000
PAYMENT_ORDER_AFTER_MS = 5_000

BOUNCE_TIMEOUT_MS = 10_000

OUTAGE_DELAY_MS = 10_000
OUTAGE_LIMIT = 60

# Fixed as-of date for ages: 2026-06-18 00:00:00 at UTC+8.
AGE_AS_OF = "2026-06-18"

# Machine metric names that count as heartbeats and the field each reports.
HEARTBEAT_FIELDS = {"cpu": "usedPercent", "mem": "usedPercent", "swap": "usedPercent", "load": "load5"}
# Field reported as the gauge value per metric name.
GAUGE_FIELDS = {
    "cpu": "usedPercent", "mem": "usedPercent", "swap": "usedPercent", "disk": "usedPercent",
    "load": "load5", "net": "bytesSent",
}

# Coded values: a good comment, and the source of keyword summaries.
GOOD_APPRAISE = "1201"
KEYWORD_SOURCE = "SEARCH"
APP_LOG_TOPIC = "ods_base_log"

# Metric meter: five-second ticks, one-minute exponentially weighted rate.
METER_TICK_MS = 5_000
METER_WINDOW_S = 60.0

HISTOGRAM_SIZE = 500
HISTOGRAM_QUANTILE = 0.75
