"""Business parameters of a run."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date

from spendloom.functions.dates import Period
from spendloom.operators.delivery.otif import STRICT_OTIF_RULE, OtifRule


@dataclass(frozen=True)
class Settings:
    """Run configuration. Reporting periods derive from `as_of`, never from the system clock.

    Attributes:
        as_of: Extract date.
        history_start: Start date of the exchange-rate calendar, and therefore of the order line
            fact table.
        suspect_currencies: Currencies whose orders are often priced in a different currency. Their
            lines are flagged and excluded from price comparisons.
        otif_rule: Definition of on time and in full (OTIF) for the mart and all reports built on it.
        min_deliveries: Minimum number of lines a supplier needs in a period to be rated.
        min_peers: Minimum number of other suppliers required for a price comparison.
        anomaly_threshold: Relative deviation from the peer median above which a price is anomalous.
        top_anomalies: Maximum number of rows in a price anomaly report.
        core_pct: Percentage of a category's turnover that its core suppliers account for.
        double_publication: Period when receipts were published to both the legacy and new topics.
        output_dir: Directory where jobs persist their tables between runs. If unset, each run
            starts from scratch in a new directory under `spark.checkpoint.dir`.
    """

    as_of: date = date(2026, 8, 12)
    history_start: date = date(2024, 1, 1)
    suspect_currencies: tuple[str, ...] = ("CNY",)
    otif_rule: OtifRule = STRICT_OTIF_RULE
    min_deliveries: int = 20
    min_peers: int = 2
    anomaly_threshold: float = 0.15
    top_anomalies: int = 15
    core_pct: int = 80
    double_publication: Period = Period(date(2026, 7, 1), date(2026, 7, 14))
    output_dir: str | None = None

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file, using the defaults for missing keys.

        Specify a period as an array of its first and last dates, and `otif_rule` as a table.
        """
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        if "suspect_currencies" in overrides:
            overrides["suspect_currencies"] = tuple(overrides["suspect_currencies"])
        if "double_publication" in overrides:
            overrides["double_publication"] = Period(*overrides["double_publication"])
        if "otif_rule" in overrides:
            overrides["otif_rule"] = OtifRule(**overrides["otif_rule"])
        return cls(**overrides)

    @property
    def calendar(self) -> Period:
        """Date range covered by exchange rates."""
        return Period(self.history_start, self.as_of)

    @property
    def closed_months(self) -> Period:
        """Date range from `history_start` through the last full month."""
        return Period(self.history_start, Period.full_months(self.as_of, 1).last)

    @property
    def delivery_period(self) -> Period:
        """Planned delivery date range used to rank suppliers."""
        return Period.full_months(self.as_of, 6)

    @property
    def price_period(self) -> Period:
        """Order date range used for price comparisons."""
        return Period.full_quarter(self.as_of)

    @property
    def spend_period(self) -> Period:
        """Order date range used for turnover analysis."""
        return Period.full_months(self.as_of, 12)

    @property
    def financial_year(self) -> Period:
        """Year used for reconciliation with finance."""
        return Period.full_year(self.as_of)


DEFAULT_SETTINGS = Settings()
