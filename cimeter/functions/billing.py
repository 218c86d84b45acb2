"""Billing rules: billed minutes, runner classes and per-minute rates."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rates:
    """USD per billed minute of each runner class."""

    linux_slim: Decimal = Decimal("0.002")
    linux_standard: Decimal = Decimal("0.006")
    windows: Decimal = Decimal("0.010")
    macos: Decimal = Decimal("0.062")


# Published per-minute prices of the hosted runners: slim Linux, standard
# Linux, Windows and macOS.  Any other class is billed as standard Linux.
DEFAULT_RATES = Rates()

RATE_TYPE = "decimal(10,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billed_minutes(duration_sec="duration_sec") -> Column:
    """Each job rounds up to whole minutes with a one-minute floor (NULL bills 1)."""
    d = _col(duration_sec)
    return F.greatest(F.ceil(d / F.lit(60.0)), F.lit(1)).cast("int")


def os_category(runner_os="runner_os") -> Column:
    """'Linux', 'Windows', 'macOS' or 'Other' from the runner OS label; first match wins."""
    low = F.lower(_col(runner_os))
    return (F.when(low.contains("ubuntu") | low.contains("linux"), F.lit("Linux"))
            .when(low.contains("windows"), F.lit("Windows"))
            .when(low.contains("macos"), F.lit("macOS"))
            .otherwise(F.lit("Other")))


def is_slim(runner_label="runner_label") -> Column:
    """True when the label text contains 'slim' (case-sensitive); NULL gives false."""
    return F.coalesce(_col(runner_label).contains("slim"), F.lit(False))


def runner_type(category="os_category", slim="is_slim") -> Column:
    """'slim' only for slim Linux runners; every other runner is 'standard'."""
    return F.when((_col(category) == "Linux") & _col(slim), F.lit("slim")).otherwise(F.lit("standard"))


def cost_per_minute(category="os_category", slim="is_slim", rates: Rates = DEFAULT_RATES) -> Column:
    """Rate of a runner class as ``decimal(10,6)``.

    The rate table has four entries, so it is a constant CASE expression that
    Catalyst folds into the scan's projection rather than a joined table.
    """
    cat, sl = _col(category), _col(slim)

    def lit(v):
        return F.lit(v).cast(RATE_TYPE)

    return (F.when((cat == "Linux") & sl, lit(rates.linux_slim))
            .when(cat == "Linux", lit(rates.linux_standard))
            .when(cat == "Windows", lit(rates.windows))
            .when(cat == "macOS", lit(rates.macos))
            .otherwise(lit(rates.linux_standard)))


def pricing_rows(rates: Rates = DEFAULT_RATES):
    """The rate table as rows of (os_category, runner_type, cost_per_min)."""
    return [
        ("Linux", "standard", rates.linux_standard),
        ("Linux", "slim", rates.linux_slim),
        ("Windows", "standard", rates.windows),
        ("macOS", "standard", rates.macos),
    ]


def pricing_table(spark, rates: Rates = DEFAULT_RATES):
    """The rate table as a DataFrame, for ad hoc SQL and for joining a custom price list."""
    return spark.createDataFrame(pricing_rows(rates), f"os_category string, runner_type string, cost_per_min {RATE_TYPE}")
