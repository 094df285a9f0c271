"""Preset date ranges and segments for the built-in queries."""

from dataclasses import replace

from celltally.intervals import between
from celltally.selection import Selection

# The two days of landed logs covered by the scheduled load and backfill queries.
SCHEDULE = between("2024-02-29T00:00:00Z", "2024-03-02T00:00:00Z")
LAST_SCHEDULED_HOUR = "2024-03-01T23:00:00Z"

# Three full weeks. Operations monitors the "core" network; marketing tracks the "focus" customers.
REPORTING_PERIOD = Selection("2024-02-05", "2024-02-25")
CORE_SERVICES = ("data", "voice")
CORE_REGIONS = ("North", "South")
WIDER_REGIONS = ("North", "South", "East")
FOCUS_PLANS = ("prepaid", "business")
FOCUS_CITIES = ("Velmora", "Port Askell", "Tarnwyck")

CORE_NETWORK = replace(REPORTING_PERIOD, event_type=CORE_SERVICES, region=CORE_REGIONS)
FOCUS_CUSTOMERS = replace(REPORTING_PERIOD, plan=FOCUS_PLANS, city=FOCUS_CITIES)
FOCUS_ON_CORE = replace(CORE_NETWORK, plan=FOCUS_PLANS, city=FOCUS_CITIES)

# Baseline and current selections for comparison queries.
PINNED_WEEK = Selection("2024-02-12", "2024-02-18", region="North", plan=FOCUS_PLANS)
CURRENT_WEEK = Selection(
    "2024-02-19", "2024-02-25", region=CORE_REGIONS, plan=FOCUS_PLANS
)
