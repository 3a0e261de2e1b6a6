"""Registry of streaming jobs that maintain a live table, keyed by CLI name."""

from tillflow.streaming.bursts import BurstDetector
from tillflow.streaming.closed_hours import ClosedHourRevenue
from tillflow.streaming.late_messages import LateMessageDetector
from tillflow.streaming.lifetime_totals import LifetimeTotals
from tillflow.streaming.live_metrics import LiveDailyMetrics
from tillflow.streaming.live_sales import HourlyCategoryRevenue, SlidingCountrySales
from tillflow.streaming.price_check import PriceAnomalyDetector
from tillflow.streaming.progress import MessageArchiver
from tillflow.streaming.quarantine import Quarantine
from tillflow.streaming.retries import MessageDeduplicator
from tillflow.streaming.sessions import Sessionizer

# Constructed with a SparkSession and a job directory.
TOPIC_JOBS = {
    "archive": MessageArchiver,
    "bursts": BurstDetector,
    "closed-hours": ClosedHourRevenue,
    "country-sales": SlidingCountrySales,
    "hourly-revenue": HourlyCategoryRevenue,
    "late-messages": LateMessageDetector,
    "quarantine": Quarantine,
    "retries": MessageDeduplicator,
    "sessions": Sessionizer,
}

# Constructed with a SparkSession, a job directory and the lake DataFrame.
LAKE_JOBS = {
    "daily-metrics": LiveDailyMetrics,
    "lifetime-totals": LifetimeTotals,
    "price-check": PriceAnomalyDetector,
}
