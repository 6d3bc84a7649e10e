"""Scalar Column builders; all run inside the JVM as native expressions."""

from isobar.functions.weather import (
    epoch_to_timestamp,
    first_description,
    kelvin_to_fahrenheit,
)
from isobar.functions.text import (
    decimal_text,
    fold_text,
    normalise_country,
    normalise_postal_code,
    request_url,
    utf8_text,
)

__all__ = [
    "decimal_text",
    "epoch_to_timestamp",
    "first_description",
    "fold_text",
    "kelvin_to_fahrenheit",
    "normalise_country",
    "normalise_postal_code",
    "request_url",
    "utf8_text",
]
