"""Column expressions shared by the reports.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media that do not count as a paid click; every other non-NULL medium is paid.
UNPAID_MEDIA = ("organic",)

# Closing reasons that mark a purchase, one per report family, kept exactly as
# the CRM stores them ("successfully completed", its lower-case spelling and
# "successful sale").
PURCHASE_REASON = "Успешно реализовано"
PURCHASE_REASON_LOWER = "успешно реализовано"
WON_REASON = "Успешная продажа"

# CRM status of a won deal.
WON_STATUS = 142
LOST_STATUS = 143

# Source normalisation rules for the traffic dashboard, checked in this order:
# the first case-insensitive substring hit gives the channel name.
SOURCE_RULES = (
    (("ya",), "yandex"),
    (("tg", "teleg"), "telegram"),
    (("vk",), "vkontakte"),
    (("facebook",), "facebook"),
    (("tw",), "twitter"),
)

# Weekday labels for extract(dow) values, Sunday = 0, sorted Monday first.
WEEKDAY_LABELS = {
    1: "1.Monday",
    2: "2.Tuesday",
    3: "3.Wednesday",
    4: "4.Thursday",
    5: "5.Friday",
    6: "6.Saturday",
    0: "7.Sunday",
}

_MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_paid(medium: str | Column = "medium", unpaid: Sequence[str] = UNPAID_MEDIA) -> Column:
    """A paid visit: medium present and not one of the unpaid media (exact text)."""
    m = col_of(medium)
    return m.isNotNull() & ~m.isin(*unpaid)


def is_purchase(reason: str | Column = "closing_reason", status: str | Column = "status_id",
                purchase_reason: str | None = PURCHASE_REASON,
                won_status: int | None = WON_STATUS) -> Column:
    """Purchase rule: the closing reason equals a literal or the status is won.

    NULL on either side never matches, so the predicate is never NULL.
    """
    checks = []
    if purchase_reason is not None:
        checks.append(F.coalesce(col_of(reason) == F.lit(purchase_reason), F.lit(False)))
    if won_status is not None:
        checks.append(F.coalesce(col_of(status) == F.lit(won_status), F.lit(False)))
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def day(ts: str | Column) -> Column:
    """Calendar day of a timestamp (zone-less timestamps keep their wall clock)."""
    return F.to_date(col_of(ts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as a long.

    Computed from the wall-clock fields, so the value never depends on the
    session time zone (no daylight-saving gaps) and orders like the timestamp.
    """
    t = col_of(ts)
    days = F.unix_date(F.to_date(t)).cast("long")
    secs = F.extract(F.lit("SECOND"), t)  # seconds with microsecond fraction
    return (days * F.lit(_MICROS_PER_DAY)
            + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000)
            + (secs * F.lit(1_000_000)).cast("long"))


def nulls_last_key(c: str | Column) -> list[Column]:
    """Struct fields that order a value ascending with NULL last under min()."""
    x = col_of(c)
    return [x.isNull(), x]


def capitalize_first(text: str | Column) -> Column:
    """Upper-case the first character and keep the rest unchanged (not initcap)."""
    t = col_of(text)
    return F.concat(F.upper(F.substr(t, F.lit(1), F.lit(1))), F.substr(t, F.lit(2)))


def normalize_source(source: str | Column = "source",
                     rules: Iterable[tuple[Sequence[str], str]] = SOURCE_RULES) -> Column:
    """Channel name: the first rule whose substring occurs (any case) wins."""
    s = col_of(source)
    lowered = F.lower(s)
    expr = None
    for needles, label in rules:
        hit = None
        for needle in needles:
            h = lowered.contains(needle.lower())
            hit = h if hit is None else (hit | h)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return s if expr is None else expr.otherwise(s)


def source_label(source: str | Column = "source") -> Column:
    """Dashboard label: normalised channel with its first character upper-cased."""
    return capitalize_first(normalize_source(source))


def day_label(ts: str | Column) -> Column:
    """Day written dd-MM-yyyy with zero padding."""
    return F.date_format(col_of(ts), "dd-MM-yyyy")


def week_of_month(ts: str | Column) -> Column:
    """Seven-day block of the month as text: days 1-7 give '1', 29-31 give '5'."""
    d = F.dayofmonth(col_of(ts))
    return (F.floor((d - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("long").cast("string")


def day_of_week(ts: str | Column) -> Column:
    """0 for Sunday, 1 Monday ... 6 Saturday."""
    return (F.dayofweek(col_of(ts)) - F.lit(1)).cast("long")


def weekday_label(dow: str | Column) -> Column:
    d = col_of(dow)
    expr = None
    for value, label in WEEKDAY_LABELS.items():
        expr = F.when(d == value, F.lit(label)) if expr is None else expr.when(d == value, F.lit(label))
    return expr


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the day."""
    return F.date_trunc("week", col_of(ts)).cast("date")


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "month")


def rounded_ratio(numerator: str | Column, denominator: str | Column,
                  scale_by: int = 1) -> Column:
    """Exact ``scale_by * n / d`` rounded to two places, halves away from zero.

    Done in integer hundredths on decimal(38,0) so no binary float or
    intermediate decimal rounding can move a half: hundredths =
    (200 * |k n| + |d|) div (2 |d|), signed afterwards. NULL when d is 0 or
    either side is NULL; returns decimal(20,2).
    """
    n = col_of(numerator).cast("decimal(38,0)") * F.lit(scale_by).cast("decimal(38,0)")
    d = col_of(denominator).cast("decimal(38,0)")
    an, ad = F.abs(n), F.abs(d)
    top = an * F.lit(200) + ad
    bottom = ad * F.lit(2)
    # exact floor division: subtract the remainder, then divide a multiple of d
    hundredths = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (hundredths != 0), -hundredths).otherwise(hundredths)
    value = (signed / F.lit(100)).cast("decimal(20,2)")
    return F.when(d != 0, value)


def ratio_or_zero(numerator: str | Column, denominator: str | Column,
                  scale_by: int = 1) -> Column:
    """rounded_ratio with 0 for a zero denominator or a NULL result."""
    return F.coalesce(rounded_ratio(numerator, denominator, scale_by),
                      F.lit(0).cast("decimal(20,2)"))
