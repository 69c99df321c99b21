"""Current state of booking identities, and their history.

A booking identity is one passenger on one flight departure: passenger id,
operating carrier, origin, destination and departure text.  Every event about
the identity repeats its full state; the newest event wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.calendar import iso_instant
from aerolens.operators.state import asc_nulls_last, desc_nulls_last, first_per_key, ordered_row
from aerolens.schemas import CURRENT_STATE_COLUMNS, IDENTITY_COLUMNS


def event_instant(col: str = "event_timestamp") -> Column:
    """Event time of a row: its ISO-8601 text as an instant, NULL when unreadable."""
    return iso_instant(F.col(col))


def current_state_order() -> list[Column | str]:
    """Preference among rows of one identity: newest event time, then status, arrival
    text and event text ascending; NULLs last everywhere, text by code point."""
    return (
        desc_nulls_last(F.unix_micros(event_instant()))
        + asc_nulls_last("booking_status")
        + asc_nulls_last("arrival_datetime")
        + asc_nulls_last("event_timestamp")
    )


def utc_day(micros: Column) -> Column:
    """The number of the UTC day of an instant given in microseconds."""
    return F.floor(micros / 86_400_000_000)


def in_arrival_range(bookings: DataFrame, start_date=None, end_date=None) -> DataFrame:
    if start_date is None and end_date is None:
        return bookings
    return bookings.where(F.col("arrival_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))


def booking_current_state(bookings: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """One row per identity: its preferred (newest) row, whatever its status.

    With a range, rows arriving outside it are dropped first, so a newer event
    that moves the arrival out of range leaves the older in-range row current.
    """
    rows = in_arrival_range(bookings, start_date, end_date)
    payload = [c for c in CURRENT_STATE_COLUMNS if c not in IDENTITY_COLUMNS]
    best = first_per_key(rows, IDENTITY_COLUMNS, current_state_order(), payload)
    return best.select(*CURRENT_STATE_COLUMNS)


def events_up_to(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows whose event time is at or before ``as_of``; unreadable event times are dropped."""
    return bookings.where(event_instant() <= F.lit(as_of).cast("timestamp"))


def booking_state_as_of(bookings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current state as it stood at ``as_of``, from the events known by then."""
    return booking_current_state(events_up_to(bookings, as_of))


def match_null_safe(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    """Equality of ``cols`` with the ``prefix``-ed columns of ``right``, NULL equal to NULL."""
    cond = None
    for c in cols:
        x = left[c].eqNullSafe(right[prefix + c])
        cond = x if cond is None else cond & x
    return cond


def booking_status_history(bookings: DataFrame) -> DataFrame:
    """Status periods per identity, a slowly changing history of its status.

    Rows are ordered by event time; among equal times the row the current state
    prefers comes last (status descending, NULL first).  Consecutive rows with
    the same status (NULL equal to NULL) form one period, valid from its first
    row's time until the next period's first row time.

    Built so that no identity is ever processed whole in one task: a chunk is the
    rows of one identity and one UTC day, taken from the event time itself, so a
    row lies in the same chunk however often Spark computes it.  Runs are found
    inside each chunk with a window; a small per-chunk table stitches runs that
    continue across chunk borders and numbers them; periods are then aggregates
    and an equi-join to the next period.
    """
    rows = (bookings.select(*IDENTITY_COLUMNS, event_instant().alias("__t"), "booking_status")
            .where(F.col("__t").isNotNull())
            .distinct())
    order = [F.col("__t").asc(), F.col("booking_status").desc_nulls_first()]
    chunked = rows.withColumn("__day", utc_day(F.unix_micros("__t")))
    w = Window.partitionBy(*IDENTITY_COLUMNS, "__day").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("booking_status").over(w)
    rn = F.row_number().over(w)
    local = (chunked
             .withColumn("__rn", rn)
             .withColumn("__start", F.when((F.col("__rn") == 1) | ~prev.eqNullSafe(F.col("booking_status")), 1)
                         .otherwise(0))
             .withColumn("__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("__size", F.count(F.lit(1)).over(whole)))
    st = F.struct(F.col("booking_status").alias("s"))
    chunks = (local.groupBy(*IDENTITY_COLUMNS, "__day")
              .agg(F.max(F.when(F.col("__rn") == 1, st)).alias("__first"),
                   F.max(F.when(F.col("__rn") == F.col("__size"), st)).alias("__last"),
                   F.max("__run").alias("__runs")))
    # Per identity there are at most as many chunks as days.
    cw = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("__day")
    prev_last = F.lag("__last").over(cw)
    cont = (prev_last.isNotNull() & prev_last["s"].eqNullSafe(F.col("__first")["s"])).cast("int")
    chunks = chunks.withColumn("__cont", cont).withColumn("__new", F.col("__runs") - F.col("__cont"))
    chunks = chunks.withColumn("__offset", F.coalesce(
        F.sum("__new").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ck = chunks.select(*[F.col(c).alias("__c_" + c) for c in IDENTITY_COLUMNS],
                       F.col("__day").alias("__c___day"), "__offset", "__cont")
    joined = local.join(ck, match_null_safe(local, ck, IDENTITY_COLUMNS + ["__day"], "__c_"), "inner")
    numbered = joined.withColumn("period_no", F.col("__offset") + F.col("__run") - F.col("__cont"))
    periods = (numbered.groupBy(*IDENTITY_COLUMNS, "period_no", "booking_status")
               .agg(F.min("__t").alias("valid_from")))
    nxt = periods.select(*[F.col(c).alias("__n_" + c) for c in IDENTITY_COLUMNS],
                         (F.col("period_no") - 1).alias("__n_period_no"), F.col("valid_from").alias("valid_to"))
    out = periods.join(nxt, match_null_safe(periods, nxt, IDENTITY_COLUMNS + ["period_no"], "__n_"), "left")
    return out.select(
        *IDENTITY_COLUMNS,
        F.col("period_no").cast("int").alias("period_no"),
        "booking_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def status_transition_counts(history: DataFrame) -> DataFrame:
    """Transitions between consecutive status periods of each identity, counted per (from, to).

    Each period meets its predecessor through an equi-join on (identity,
    period number - 1), so a long history is spread over tasks like any key.
    """
    prev = history.select(*[F.col(c).alias("__p_" + c) for c in IDENTITY_COLUMNS],
                          (F.col("period_no") + 1).alias("__p_period_no"),
                          F.col("booking_status").alias("from_status"))
    pairs = history.join(prev, match_null_safe(history, prev, IDENTITY_COLUMNS + ["period_no"], "__p_"), "inner")
    return (pairs.groupBy("from_status", F.col("booking_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transition_count")))


def earliest_row_order() -> list[Column | str]:
    """Order for an identity's earliest row: oldest readable event time first, then as the current state."""
    return (
        asc_nulls_last(F.unix_micros(event_instant()))
        + asc_nulls_last("booking_status")
        + asc_nulls_last("arrival_datetime")
        + asc_nulls_last("event_timestamp")
    )


def current_and_earliest(bookings: DataFrame, earliest_payload: list[str]) -> DataFrame:
    """Current state of each identity together with fields of its earliest row, in one aggregate.

    Adds ``first_event`` (the earliest readable event time, NULL if none) and
    ``first_<col>`` for each column of ``earliest_payload``.
    """
    payload = [c for c in CURRENT_STATE_COLUMNS if c not in IDENTITY_COLUMNS]
    cur = F.min(ordered_row(current_state_order(), payload)).alias("__cur")
    first = F.min(ordered_row(earliest_row_order(), earliest_payload)).alias("__first")
    agg = bookings.groupBy(*IDENTITY_COLUMNS).agg(cur, first, F.min(event_instant()).alias("first_event"))
    return agg.select(
        *IDENTITY_COLUMNS,
        *[F.col(f"__cur.{p}").alias(p) for p in payload],
        "first_event",
        *[F.col(f"__first.{p}").alias(f"first_{p}") for p in earliest_payload],
    )


def booking_changes(rows: DataFrame, since: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Identities whose status or arrival differs between the states known at two moments.

    ``rows`` are flat booking rows with their ``received_at``.  The state at a moment
    comes from the rows received before it; without ``until`` all rows count.  Both
    states are found in one aggregate.  ``change`` is ``new`` for identities that the
    earlier state lacks, else ``changed``.
    """
    row = ordered_row(current_state_order(), ["booking_status", "arrival_datetime"])

    def state_at(moment: dt.datetime | None) -> Column:
        return F.min(row if moment is None else F.when(F.col("received_at") < F.lit(moment).cast("timestamp"), row))

    both = rows.groupBy(*IDENTITY_COLUMNS).agg(state_at(since).alias("old"), state_at(until).alias("new"))
    same = (F.col("old.booking_status").eqNullSafe(F.col("new.booking_status"))
            & F.col("old.arrival_datetime").eqNullSafe(F.col("new.arrival_datetime")))
    return (both.where(F.col("new").isNotNull() & (F.col("old").isNull() | ~same))
            .select(*IDENTITY_COLUMNS, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
                    F.col("old.booking_status").alias("old_status"), F.col("new.booking_status").alias("new_status"),
                    F.col("old.arrival_datetime").alias("old_arrival"), F.col("new.arrival_datetime").alias("new_arrival")))
