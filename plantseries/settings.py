"""Shared settings for cleaning, feature derivation and export."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from plantseries import schemas

BOUNDS_MODES = ("clamp", "blank", "drop")


class Mill(NamedTuple):
    """A coal mill's name and the names of its feed, current and derived ratio columns."""

    name: str
    feed: str
    current: str
    ratio: str


STANDARD_MILLS = tuple(
    Mill(x, f"feed_{x}", f"current_{x}", f"ratio_{x}") for x in schemas.MILLS
)


@dataclass(frozen=True)
class Settings:
    """Configuration for building a feature table from sensor readings.

    Attributes:
        start, end: Inclusive time range of the readings to process.
        step_seconds: Interval of the resampling grid.
        bounds_mode: How to handle a reading outside its physical bounds: ``clamp`` clips it to
            the bound, ``blank`` sets it to null and ``drop`` removes the row.
        window_rows: Size of the smoothing window for mill ratios. Defaults to seven days of rows.
        idle_current: Motor current threshold. A mill is idle below it and running above it.
        min_load, min_total_feed, min_single_feed: Thresholds for the export's operating filters.
        load, mills, extra_coal: Input and output column names for feature derivation.
        features: Columns of the aligned frame. Defaults to all features in the catalog.
        max_features: Maximum number of feature names. Larger catalogs are rejected because very wide
            DataFrames are slow to plan. Increase the limit or set ``features`` explicitly.
        lab_prefix: Prefix of catalog members that come from the lab rather than a sensor.
        lab_columns: Measurement columns in the lab table.
    """

    start: datetime = datetime(2017, 5, 1)
    end: datetime = datetime(2019, 12, 20)
    step_seconds: int = 20
    bounds_mode: str = "clamp"
    window_rows: int = 30_240
    idle_current: float = 15.0
    min_load: float = 200.0
    min_total_feed: float = 1.0
    min_single_feed: float = 1.0
    load: str = "unit_load"
    mills: tuple[Mill, ...] = STANDARD_MILLS
    extra_coal: str = "extra_coal"
    features: tuple[str, ...] | None = None
    max_features: int = 10_000
    lab_prefix: str = "Lab."
    lab_columns: tuple[str, ...] = schemas.LAB_COLUMNS

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The time range ends ({self.end}) before it starts ({self.start})"
            )
        if self.step_seconds < 1 or self.window_rows < 1:
            raise ValueError("step_seconds and window_rows must be at least 1")
        if self.bounds_mode not in BOUNDS_MODES:
            raise ValueError(
                f"bounds_mode must be one of {BOUNDS_MODES}, not {self.bounds_mode!r}"
            )
        if not self.mills:
            raise ValueError("At least one mill is needed")

    @property
    def days(self) -> tuple[date, date]:
        """The first and last day of the time range."""
        return self.start.date(), self.end.date()

    @property
    def feeds(self) -> list[str]:
        """The feed column name for each mill."""
        return [mill.feed for mill in self.mills]

    @property
    def ratios(self) -> list[str]:
        """The derived ratio column name for each mill."""
        return [mill.ratio for mill in self.mills]

    @property
    def steps_per_hour(self) -> float:
        """The number of grid rows per hour. Divide summed rates (t/h, MW) by this to get totals (t, MWh)."""
        return 3600 / self.step_seconds


DEFAULTS = Settings()
# For consumers that need a fixed schema regardless of the catalog contents.
STANDARD_COLUMNS = Settings(features=schemas.FEATURES)
