"""Business parameters shared by all jobs. The library never reads the system clock: jobs are passed ``today``."""

from __future__ import annotations

import re
from dataclasses import dataclass

# The markets in which ads are served.
SITES = ("MLA", "MLB", "MLC", "MCO", "MLM", "MLU", "MEC", "MPE")

# A user agent that contains any of these keywords (case-insensitive) is treated as a bot.
ROBOT_WORDS = (
    "libwww",
    "wget",
    "lwp",
    "bbbike",
    "java",
    "spider",
    "crawl",
    "slurp",
    "bot",
    "feedburner",
    "googleimageproxy",
    "google web preview",
)

# Tracker labels for impressions ("prints"), clicks, orders and programmatic traffic.
PRINT_EVENT = "display_prints"
CLICK_EVENT = "display_clicks"
CONVERSION_PATH = "/display/attribution/orders"
TRACKED_PATHS = (
    "/display/prints",
    "/display/clicks",
    "/display/views",
    CONVERSION_PATH,
)
PROGRAMMATIC_SOURCE = "DSP"
PROGRAMMATIC_CAMPAIGN = "PROGRAMMATIC"
CONVERSION_STRATEGY = "conversion"

# Site codes become directory names, so they are restricted to characters that every file system supports.
SITE_CODE = "[A-Za-z0-9][A-Za-z0-9_-]{0,31}"


@dataclass(frozen=True)
class Settings:
    """Configuration for a run's event counting and rate estimation.

    Attributes:
        sites: Markets to process. Log rows of any other site are ignored.
        utc_offset_hours: Fixed UTC offset of the local time used by ``hour`` and the ingest high-water marks.
        click_window: Maximum print-to-click delay for attribution, in whole seconds.
        robot_words: Keywords that identify a user agent as a bot.
        lookback_days: Lookback window for a cold start, the site activity check and the input checks.
        minimum_prints: Lifetime prints a creative needs to get its own parameters.
        window_days: Number of full days before today used for the CTR estimate.
        divider: Values above 1 weaken the default prior for new creatives.
        epsilon: Exploration rate passed to the bidder with every line item.
        env: Environment that the artifact is published for, such as ``test`` or ``prod``.
        artifact: Name of the artifact without its environment prefix.
    """

    sites: tuple[str, ...] = SITES
    utc_offset_hours: int = -4
    click_window: int = 86_400
    robot_words: tuple[str, ...] = ROBOT_WORDS
    lookback_days: int = 7
    minimum_prints: int = 500
    window_days: int = 3
    divider: float = 1.0
    epsilon: float = 0.2
    env: str = "test"
    artifact: str = "ctr_beta_parameters"

    def __post_init__(self) -> None:
        if (
            isinstance(self.sites, str)
            or not self.sites
            or len(set(self.sites)) < len(self.sites)
        ):
            raise ValueError(
                f"sites must list one or more different site codes, got {self.sites!r}"
            )
        for site in self.sites:
            if not re.fullmatch(SITE_CODE, site):
                raise ValueError(f"{site!r} is not a site code")
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", self.artifact_name):
            raise ValueError(f"{self.artifact_name!r} cannot name an artifact")
        if self.click_window < 0 or self.lookback_days < 0:
            raise ValueError("click_window and lookback_days must not be negative")
        if self.window_days < 1 or self.divider <= 0:
            raise ValueError("window_days and divider must be positive")
        if not 0 <= self.epsilon <= 1:
            raise ValueError("epsilon must lie between 0 and 1")

    @property
    def artifact_name(self) -> str:
        """The name under which this environment's parameters are published."""
        return f"{self.env}_{self.artifact}"

    @property
    def stage(self) -> str:
        """The environment label used as the version suffix."""
        return "Production" if self.env == "prod" else self.env.capitalize()


DEFAULTS = Settings()
PRODUCTION = Settings(env="prod")
