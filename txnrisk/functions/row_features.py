"""Row-level features, defined as SQL expressions keyed by feature name."""

from __future__ import annotations

from txnrisk.functions.sql import DAY_MICROS, HOUR_MICROS, literal, utc_date

AUTH_MICROS = "unix_micros(authtimestamp)"

_DATE = utc_date("authtimestamp")
_HOUR = f"int(pmod({AUTH_MICROS}, {DAY_MICROS}) div {HOUR_MICROS})"
_WEEKDAY = f"weekday({_DATE})"

CALENDAR_FEATURES = {
    "hour_of_day": _HOUR,
    "dayofweek": _WEEKDAY,
    "day_of_month": f"dayofmonth({_DATE})",
    "is_weekend": f"if({_WEEKDAY} >= 5, 1, 0)",
    "hour_sin": f"sin(2 * pi() * {_HOUR} / 24)",
    "hour_cos": f"cos(2 * pi() * {_HOUR} / 24)",
    "dow_sin": f"sin(2 * pi() * {_WEEKDAY} / 7)",
    "dow_cos": f"cos(2 * pi() * {_WEEKDAY} / 7)",
}

# A null country counts as a mismatch because the billing address can't be verified.
COUNTRY_MISMATCH_FEATURES = {
    "card_billing_mismatch": "if(cardcountry = billing_country, 0, 1)",
    "geoip_billing_mismatch": "if(geoip_country_code = billing_country, 0, 1)",
}

# Requires the card_avg_amount column.
AMOUNT_DEVIATION_FEATURES = {
    "amount_deviation": "euramount - card_avg_amount",
    "amount_ratio": "coalesce(try_divide(euramount, card_avg_amount), 1D)",
}

# Requires the velocity count columns.
BURST_FEATURES = {
    "amount_velocity_7d": "euramount * card_txn_7d",
    "velocity_accel": "card_txn_1d - card_txn_7d / 7D",
}


def scaled_amount_features(cap: float | None) -> dict[str, str]:
    """Return SQL for the amount capped at `cap` and for the log amount, which treats refunds as 0."""
    return {
        "euramount_capped": f"if(euramount > {literal(cap)}, {literal(cap)}, euramount)",
        "log_euramount": "log1p(if(euramount < 0, 0D, euramount))",
    }


def hours_since(start_micros: str) -> str:
    """Return SQL for the fractional hours from `start_micros` to the row's authorisation timestamp."""
    return f"({AUTH_MICROS} - {start_micros}) / {HOUR_MICROS}D"
