"""Column expressions for platform support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolens.functions.logic import first_match, is_true
from ludolens.functions.numbers import percent

# Maps each platform to its boolean column in the catalogue.
PLATFORMS = {
    "windows": "platforms_windows",
    "mac": "platforms_mac",
    "linux": "platforms_linux",
}


def platform_count() -> Column:
    """Count the supported platforms, treating null flags as false."""
    windows, mac, linux = (is_true(flag).cast("int") for flag in PLATFORMS.values())
    return windows + mac + linux


def known_platform_count() -> Column:
    """Count the supported platforms; return null if any flag is null."""
    windows, mac, linux = (F.col(flag).cast("int") for flag in PLATFORMS.values())
    return windows + mac + linux


def supports_exact_platforms(*platforms: str) -> Column:
    """Check whether the game supports exactly the given platforms."""
    windows, mac, linux = (
        is_true(flag) == (name in platforms) for name, flag in PLATFORMS.items()
    )
    return windows & mac & linux


def platform_strategy() -> Column:
    """Classify the release strategy; return null for Mac only, Linux only or no platform."""
    return first_match(
        [
            ("Windows Only", supports_exact_platforms("windows")),
            ("Windows + Mac", supports_exact_platforms("windows", "mac")),
            ("Multi-Platform", platform_count() >= 2),
        ]
    )


def platform_names() -> Column:
    """Return an array of supported platform names."""
    return F.array_compact(
        F.array(
            *(F.when(F.col(flag), name.title()) for name, flag in PLATFORMS.items())
        )
    )


def platform_rates(among: Column | None = None) -> list[Column]:
    """Aggregate ``windows_rate``, ``mac_rate`` and ``linux_rate`` as percentages of the rows matching ``among``."""
    among = F.lit(True) if among is None else among
    return [
        percent(F.count_if(among & F.col(flag)), F.count_if(among)).alias(
            f"{name}_rate"
        )
        for name, flag in PLATFORMS.items()
    ]
