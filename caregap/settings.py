"""Configuration for a pipeline run."""

from dataclasses import dataclass

from caregap.errors import InputError
from caregap.functions.codes import GEOID_WIDTH


@dataclass(frozen=True)
class Settings:
    """Parameters of an analysis.

    Attributes:
        vintage: Year of the population estimates that rates are based on.
        min_pop_65p: Minimum population aged 65 or over for a county to be ranked.
        keep_key_letters: Keep letters in provider keys, to distinguish ``45E001`` from ``45F001``.
            By default only digits are kept.
        offline: Geocode agencies from the ZIP cache alone and ignore the lookup responses.
        reuse_cache: Use the cache from earlier runs in addition to the lookup responses. ZIPs then
            stay resolved when the response log is rotated, and are reported as cache hits.
        override_patterns: Treat a ZIP override's ``address_text`` as a regular expression.
        code_width: Number of digits in a county code, used to restore missing leading zeros.
    """

    vintage: int = 2023
    min_pop_65p: int = 1000
    keep_key_letters: bool = False
    offline: bool = False
    reuse_cache: bool = False
    override_patterns: bool = False
    code_width: int = GEOID_WIDTH

    def __post_init__(self) -> None:
        if self.min_pop_65p <= 0:
            raise InputError(
                "min_pop_65p must be positive: an empty county has no rate to rank"
            )
