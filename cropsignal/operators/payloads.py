"""Archive responses: triage, decoding into daily rows and fetch bookkeeping.

A response is read once into the fields that we use: the ``daily`` arrays of the
variables asked for, ``error`` and ``reason``. Responses that a fetch landed hold their content parsed
(``content``, a VARIANT), so triage and decoding read no JSON text; of others the ``body`` is parsed.
Triage and decoding share one parse and all of it runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import DAILY_MEASURES, MAX_ATTEMPTS, THROTTLE_PAUSE_SECONDS
from .landing import latest_per_key

REQUEST_KEY = ("location_id", "start_date", "end_date")

RESPONSE_COLUMNS = ("response_id", "location_id", "region", "start_date", "end_date",
                    "attempt", "status", "requested_at")


def body_schema(variables: Sequence[str]) -> T.StructType:
    daily = [T.StructField("time", T.ArrayType(T.StringType())), *[T.StructField(m, T.ArrayType(T.DoubleType())) for m in variables]]
    return T.StructType([T.StructField("daily", T.StructType(daily)), T.StructField("error", T.BooleanType()),
                         T.StructField("reason", T.StringType())])


def _is_object() -> F.Column:
    """Whether the body is one JSON object with nothing after it."""
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    return F.coalesce(F.col("body").rlike(r"^\s*\{") & one_value, F.lit(False))


def with_content(payloads: DataFrame) -> DataFrame:
    """Adds ``content``, the body as a VARIANT, NULL unless it is a JSON object: whatever it holds can be read later by name."""
    return payloads.withColumn("content", F.when(_is_object(), F.try_parse_json("body")))


def _from_content(variables: Sequence[str]) -> F.Column:
    read = lambda path, kind: F.try_variant_get(F.col("content"), path, kind)
    daily = F.struct(read("$.daily.time", "array<string>").alias("time"), *[read(f"$.daily.{m}", "array<double>").alias(m) for m in variables])
    has_daily = F.startswith(F.schema_of_variant(read("$.daily", "variant")), F.lit("OBJECT"))
    return F.struct(F.when(has_daily, daily).alias("daily"), read("$.error", "boolean").alias("error"), read("$.reason", "string").alias("reason"))


def with_parsed_body(payloads: DataFrame, variables: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """Adds ``_is_object`` (the body is one JSON object, nothing after it) and ``_body``, its fields with the ``variables``.

    They pass through ``inline``, which keeps later filters from parsing the body again.
    """
    if "content" in payloads.columns:
        parsed = F.struct(F.col("content").isNotNull().alias("_is_object"), _from_content(variables).alias("_body"))
    else:
        parsed = F.struct(_is_object().alias("_is_object"), F.from_json("body", body_schema(variables)).alias("_body"))
    return payloads.select("*", F.inline(F.array(parsed)))


def outcome_expr() -> F.Column:
    """Triage rule over a parsed response, first match wins."""
    daily = F.col("_body.daily")
    return (F.when(F.col("status") == 429, F.lit("throttled"))
            .when(F.col("status") != 200, F.lit("failed"))
            .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("failed"))
            .when(daily.isNotNull(), F.lit("ok"))
            .when(F.col("_body.error") == F.lit(True),
                  F.when(F.lower(F.coalesce(F.col("_body.reason"), F.lit(""))).contains("limit"),
                         F.lit("throttled")).otherwise(F.lit("failed")))
            .otherwise(F.lit("retry")))


def triage(payloads: DataFrame) -> DataFrame:
    """One row per distinct response with its outcome: ok, throttled, failed or retry.

    The outcome is computed on every landed row before repeated copies of a
    response are dropped: copies are identical, so they get the same outcome,
    and the de-duplication shuffle then carries the few small columns instead
    of the response bodies, which are most of the table's bytes.
    """
    outcomes = with_parsed_body(payloads).select(*RESPONSE_COLUMNS,
                                                 outcome_expr().alias("outcome"))
    return outcomes.dropDuplicates(["response_id"])


def _arrays_present(variables: Sequence[str]) -> F.Column:
    """``daily.time`` and every measure array are present."""
    ok = F.col("_body.daily.time").isNotNull()
    for m in variables:
        ok = ok & F.col(f"_body.daily.{m}").isNotNull()
    return ok


def _arrays_complete(variables: Sequence[str]) -> F.Column:
    """Every measure array is present and as long as ``daily.time``."""
    n = F.size("_body.daily.time")
    ok = _arrays_present(variables)
    for m in variables:
        ok = ok & (F.size(f"_body.daily.{m}") == n)
    return ok


def split_ok_responses(payloads: DataFrame, variables: Sequence[str] = DAILY_MEASURES) -> tuple[DataFrame, DataFrame]:
    """Ok responses that decode cleanly into the ``variables``, and ok responses quarantined.

    A quarantined response has ``reason`` ``missing_array`` (the day list or
    a measure array is absent) or ``unequal_length`` (a measure array is
    not as long as the day list); it appears once however often it landed.
    """
    parsed = with_parsed_body(payloads, variables).withColumn("outcome", outcome_expr())
    ok = parsed.filter(F.col("outcome") == "ok").withColumn("_complete", _arrays_complete(variables))
    good = ok.filter("_complete")
    reason = (F.when(~_arrays_present(variables), F.lit("missing_array"))
              .otherwise(F.lit("unequal_length")))
    bad = (ok.filter(~F.col("_complete"))
           .select(*RESPONSE_COLUMNS, reason.alias("reason"))
           .dropDuplicates(["response_id"]))
    return good, bad


def explode_days(good: DataFrame, variables: Sequence[str] = DAILY_MEASURES, within_request: bool = False) -> DataFrame:
    """One row per element of ``daily.time`` with the matching values of the ``variables``.

    ``within_request`` leaves out days before or after the range that was asked for.
    """
    zipped = F.arrays_zip(
        F.col("_body.daily.time").alias("time"),
        *[F.col(f"_body.daily.{m}").alias(m) for m in variables],
    )
    days = good.select("location_id", "region", "response_id", "requested_at", "start_date", "end_date",
                       F.inline(zipped))
    if within_request:
        days = days.filter(F.to_date("time").between(F.col("start_date"), F.col("end_date")))
    return days.select(
        "location_id", "region",
        F.to_date("time").alias("obs_date"),
        *[F.col(m) for m in variables],
        "response_id", "requested_at",
    )


def decode_days(payloads: DataFrame, variables: Sequence[str] = DAILY_MEASURES,
                within_request: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decoded archive days, one per (location, day), and the rejected responses.

    Where responses overlap, the one requested last wins, ties to the larger
    response id. Repeated response rows decode to identical rows.
    """
    good, bad = split_ok_responses(payloads, variables)
    days = explode_days(good, variables, within_request)
    winners = latest_per_key(days, ["location_id", "obs_date"],
                             [F.col("requested_at").desc(), F.col("response_id").desc()])
    return winners.drop("requested_at"), bad


def fetch_state(payloads: DataFrame, locations: DataFrame,
                max_attempts: int = MAX_ATTEMPTS,
                throttle_pause: int = THROTTLE_PAUSE_SECONDS) -> DataFrame:
    """Progress of every archive request, so a restarted fetch skips finished ones.

    ``done`` when any response was ok; ``gave_up`` after a failure or
    ``max_attempts`` attempts; otherwise ``pending``, with a pause after a
    throttled answer. Archive locations without any response are pending.
    """
    key = REQUEST_KEY
    stats = triage(payloads).groupBy(*key).agg(
        F.count("*").alias("attempts"),
        F.max_by("outcome", F.struct("requested_at", "response_id")).alias("last_outcome"),
        F.bool_or(F.col("outcome") == "ok").alias("_any_ok"),
        F.bool_or(F.col("outcome") == "failed").alias("_any_failed"),
    )
    state = (stats
             .withColumn("state",
                         F.when(F.col("_any_ok"), F.lit("done"))
                         .when(F.col("_any_failed") | (F.col("attempts") >= max_attempts),
                               F.lit("gave_up"))
                         .otherwise(F.lit("pending")))
             .withColumn("next_pause_seconds",
                         F.when((F.col("last_outcome") == "throttled") & (F.col("state") == "pending"),
                                F.lit(throttle_pause)).otherwise(F.lit(0)))
             .select(*key, "attempts", "last_outcome", "state", "next_pause_seconds"))
    asked = payloads.select("location_id").distinct()
    never = (locations.filter(F.col("feed") == "archive").select("location_id")
             .join(asked, "location_id", "left_anti")
             .select("location_id",
                     F.lit(None).cast("date").alias("start_date"),
                     F.lit(None).cast("date").alias("end_date"),
                     F.lit(0).cast("bigint").alias("attempts"),
                     F.lit(None).cast("string").alias("last_outcome"),
                     F.lit("pending").alias("state"),
                     F.lit(0).alias("next_pause_seconds")))
    return state.unionByName(never).withColumn(
        "next_pause_seconds", F.col("next_pause_seconds").cast("int"))


def remaining_requests(plan: DataFrame, state: DataFrame) -> DataFrame:
    """Planned requests that a restarted fetch still has to make.

    Drops every request whose state is ``done`` or ``gave_up``; pending ones
    and requests never asked stay, with ``attempts``, the calls already made.
    """
    known = state.filter(F.col("start_date").isNotNull()).select(*REQUEST_KEY, "attempts", "state")
    return (plan.join(known, list(REQUEST_KEY), "left")
            .filter("state IS NULL OR state = 'pending'").drop("state")
            .withColumn("attempts", F.coalesce("attempts", F.lit(0))))


def recorded_responses(plan: DataFrame, recordings: DataFrame,
                       max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The responses to ``plan`` where recorded calls answer instead of the archive.

    ``recordings`` has location_id, start_date, end_date, call_no, status and body. As in
    a live fetch, a request is made again until an answer settles it (``ok`` or ``failed``)
    or ``max_attempts`` calls are made, so later recordings stay unread. Requests
    without a recording get no response. A request for a part of a planned period (``planned_start``
    to ``planned_end``) is answered by what is recorded for that whole period.
    """
    made = F.col("attempts") if "attempts" in plan.columns else F.lit(0)
    period = ("planned_start", "planned_end") if "planned_start" in plan.columns else ("start_date", "end_date")
    requests = plan.select(*REQUEST_KEY, "region", made.alias("_made"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(period)])
    recorded = recordings.select("location_id", F.col("start_date").alias("_0"), F.col("end_date").alias("_1"), "call_no", "status", "body")
    calls = (requests.join(recorded, ["location_id", "_0", "_1"])
             .filter(F.col("call_no").between(F.col("_made") + 1, max_attempts))
             .dropDuplicates([*REQUEST_KEY, "call_no"]))
    answers = with_parsed_body(calls).select(*calls.columns, outcome_expr().alias("_outcome"))
    settling = F.when(F.col("_outcome").isin("ok", "failed"), F.col("call_no"))
    answers = answers.withColumn("_last", F.min(settling).over(Window.partitionBy(*REQUEST_KEY)))
    return answers.filter("_last IS NULL OR call_no <= _last").select(
        "location_id", "region", "start_date", "end_date", F.col("call_no").cast("int").alias("attempt"),
        "status", (F.current_timestamp() + F.make_dt_interval(secs=F.col("call_no"))).alias("requested_at"),
        "body", F.xxhash64(*REQUEST_KEY, "call_no").alias("response_id"))


def requests_without_data(plan: DataFrame, responses: DataFrame, rejected: DataFrame) -> DataFrame:
    """Planned requests that gave no days, with the number of attempts and the reason.

    The reason is why an ok response was ``rejected``, else the outcome of the last
    attempt, else ``unanswered``.
    """
    last = triage(responses).groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("attempts"), F.bool_or(F.col("outcome") == "ok").alias("_ok"),
        F.max_by("outcome", F.struct("requested_at", "response_id")).alias("_outcome"))
    why = rejected.groupBy(*REQUEST_KEY).agg(F.max("reason").alias("_rejected"))
    return (plan.select(*REQUEST_KEY, "region").join(last, list(REQUEST_KEY), "left")
            .join(why, list(REQUEST_KEY), "left")
            .filter("_ok IS NULL OR NOT _ok OR _rejected IS NOT NULL")
            .select(*REQUEST_KEY, "region", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.coalesce("_rejected", "_outcome", F.lit("unanswered")).alias("reason")))


def coverage_gaps(plan: DataFrame, days: DataFrame) -> DataFrame:
    """Ranges of planned days that no decoded archive day covers.

    ``plan`` has one row per (location, start_date, end_date) to cover and
    ``days`` the decoded (location_id, obs_date) rows. Each planned range is
    expanded to its days, the covered days are removed with an anti join, and
    runs of consecutive missing days become one row each: a day minus its
    place among the location's missing days is constant along a run. The
    window holds at most one location's planned days, however many responses
    that location has, so a location with many responses cannot overload a task.
    """
    wanted = plan.select("location_id", "region",
                         F.explode(F.sequence("start_date", "end_date")).alias("day"))
    covered = days.select("location_id", F.col("obs_date").alias("day")).distinct()
    missing = wanted.join(covered, ["location_id", "day"], "left_anti")
    place = F.row_number().over(Window.partitionBy("location_id").orderBy("day"))
    runs = missing.withColumn("_run", F.date_sub("day", place))
    return (runs.groupBy("location_id", "region", "_run")
            .agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"),
                 F.count("*").alias("n_days"))
            .drop("_run"))
