"""Attack detection settings shared by the batch and streaming jobs."""

from dataclasses import dataclass

STATUSES = ("failed", "accepted", "invalid_user", "other")

# Minimum all-time failure count for a source to be classified as a repeat offender.
MIN_FAILED = 50

# The state store keys alerts by this offset plus the window start to avoid bucket key collisions.
ALERT_KEY_OFFSET = 10_000_000_000

# Categories of the merged offender list, most urgent first.
PRIORITY = "PRIORITY"
SPIKING_NEW = "SPIKING NEW"
HISTORIC = "HISTORIC"

PANEL_ROWS = 15


@dataclass(frozen=True)
class AlertRule:
    """Alert on a bucket with failures if the source's trailing window count reaches `threshold`."""

    threshold: int = 50
    bucket_seconds: int = 30
    window_buckets: int = 10
    count_ttl_seconds: int = 360
    alert_ttl_seconds: int = 3600

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    @property
    def window_seconds(self) -> int:
        return self.bucket_seconds * self.window_buckets

    @property
    def reach_seconds(self) -> int:
        """Lookback in seconds between the starts of a window's newest and oldest buckets."""
        return self.window_seconds - self.bucket_seconds


DEFAULT_RULE = AlertRule()
