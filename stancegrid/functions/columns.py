"""Column helpers for keys, dates, labels and probabilities."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from stancegrid.constants import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, STORY_PREFIX, US_STATES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def submission_key(link_id: str | Column, prefix: str = STORY_PREFIX) -> Column:
    """Story key of a link: every occurrence of the prefix removed, not only a leading one."""
    return F.replace(_col(link_id), F.lit(prefix), F.lit(""))


def epoch_to_date(epoch_seconds: str | Column, tz: str = "UTC") -> Column:
    """Calendar day of epoch seconds in the zone ``tz``, as a DATE.

    The result never depends on the session time zone.  For UTC the day number
    is plain integer arithmetic; for another zone the instant is turned into a
    zone-less UTC wall-clock time and converted to that zone's wall clock.
    """
    s = _col(epoch_seconds)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))
    utc_wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=s.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall).cast("date")


def epoch_to_day(epoch_seconds: str | Column, tz: str = "UTC") -> Column:
    """Calendar day of epoch seconds in the zone ``tz``, as 'yyyy-MM-dd' text."""
    return epoch_to_date(epoch_seconds, tz).cast("string")


def parse_date(day_text: str | Column) -> Column:
    """Day text to DATE; text that is not a date gives NULL instead of an error."""
    return F.try_to_date(_col(day_text), "yyyy-MM-dd")


def region_key(state: str | Column) -> Column:
    """Map key of a state: its name lower-cased."""
    return F.lower(_col(state))


def in_states(flair: str | Column, allowed=US_STATES) -> Column:
    """True when the flair is exactly one of the allowed names; NULL gives false."""
    return F.coalesce(_col(flair).isin(*allowed), F.lit(False))


def positive_target(label: str | Column, positive: int = 1) -> Column:
    """1 when the three-way label is the positive value, else 0 (NULL gives 0)."""
    return F.when(_col(label) == positive, 1).otherwise(0).cast("int")


def negative_target(label: str | Column, negative: int = -1) -> Column:
    """1 when the three-way label is the negative value, else 0 (NULL gives 0)."""
    return F.when(_col(label) == negative, 1).otherwise(0).cast("int")


def class_probability(probability: str | Column, index: int = 1) -> Column:
    """Probability of class ``index`` from an MLlib probability vector, as a 32-bit float."""
    return vector_to_array(_col(probability)).getItem(index).cast("float")


def above(prob: str | Column, threshold: float) -> Column:
    """1 when a 32-bit probability is strictly above the threshold, else 0.

    Both sides are compared as doubles after the probability was narrowed to a
    float, so a float that rounds to the threshold may pass.
    """
    return F.when(_col(prob).cast("float").cast("double") > F.lit(float(threshold)), 1).otherwise(0).cast("int")


def positive_label(prob: str | Column, threshold: float = POSITIVE_THRESHOLD) -> Column:
    return above(prob, threshold)


def negative_label(prob: str | Column, threshold: float = NEGATIVE_THRESHOLD) -> Column:
    return above(prob, threshold)
