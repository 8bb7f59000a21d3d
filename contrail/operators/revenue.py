"""Recurring revenue: renewal events + client settings + FX rates -> MRR.

Each successful renewal is one fact row. Its recognition month comes from the
first present of quota start, paid-from date and invoice date, falling back to
the event time in the client's reporting time zone. The billing period comes
from the hint or else from the quota span, and the native amount is turned
into a monthly equivalent, then into EUR and into the client's reporting
currency with the month's rates. Nothing is spread over later months and
retries are not removed, so the fact grain is one row per successful event.

Money is exact decimal throughout: monthly amounts are ``decimal(18,6)``,
converted amounts ``decimal(28,6)``, each rounded half up once from the exact
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions import (
    date_strict,
    local_date,
    month_start,
    offset_time_to_utc,
    path_value,
)
from contrail.operators.core import approx_distinct, bounded_broadcast, latest_per_key

BILLING_PERIODS = ["MONTHLY", "QUARTERLY", "ANNUAL"]
# Quota spans (days, end minus start) that identify a quarterly or annual plan.
QUARTERLY_SPAN = (80, 100)
ANNUAL_SPAN = (360, 370)
MONTHS_PER_PERIOD = {"MONTHLY": 1, "QUARTERLY": 3, "ANNUAL": 12}

EVENT_COLUMNS = [
    "event_id", "event_name", "is_success", "client_code", "subscription_id", "invoice_id",
    "currency_native", "amount_native", "event_ts_utc", "invoice_date", "paid_from_date",
    "quota_from_date", "quota_to_date", "billing_period_hint", "base_product", "phase", "hub",
]
CLIENT_COLUMNS = ["client_code", "client_name", "reporting_timezone", "reporting_currency"]
FACT_COLUMNS = [
    "client_code", "client_name", "reporting_currency", "reporting_timezone", "subscription_id",
    "invoice_id", "base_product", "billing_period", "recognition_month", "currency_native",
    "amount_native", "mrr_native", "mrr_eur", "mrr_reporting_currency", "eur_per_unit_native",
    "eur_per_unit_reporting",
]
FACT_DDL = (
    "client_code STRING, client_name STRING, reporting_currency STRING, reporting_timezone STRING, subscription_id STRING, "
    "invoice_id STRING, base_product STRING, billing_period STRING, recognition_month DATE, currency_native STRING, "
    "amount_native DECIMAL(18,2), mrr_native DECIMAL(18,6), mrr_eur DECIMAL(28,6), mrr_reporting_currency DECIMAL(28,6), "
    "eur_per_unit_native DECIMAL(18,6), eur_per_unit_reporting DECIMAL(18,6)"
)


# --- staging -----------------------------------------------------------------

def stage_clients(raw: DataFrame) -> DataFrame:
    """Client settings as given: no trimming, case change, defaulting or dedupe."""
    return raw.select(F.col("clientCode").alias("client_code"), "client_name",
                      "reporting_timezone", "reporting_currency")


def stage_fx_rates(raw: DataFrame) -> DataFrame:
    """Dated quotes (EUR per unit); quotes without a parsable date are dropped."""
    return (
        raw.select(date_strict("date").alias("rate_date"), "currency",
                   F.col("eur_per_unit").try_cast("decimal(18,6)").alias("eur_per_unit"))
        .where(F.col("rate_date").isNotNull())
    )


def monthly_fx_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and month: the quote of the month's latest dated day.

    Two quotes on that day resolve to the higher rate; a NULL rate loses. Months
    without quotes get no row, nothing is carried forward.
    """
    monthly = rates.select("currency", month_start("rate_date").alias("fx_month"), "rate_date", "eur_per_unit")
    return latest_per_key(monthly, ["currency", "fx_month"], [F.col("rate_date"), F.col("eur_per_unit")],
                          payload=["eur_per_unit"])


def daily_fx_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and exact date: the highest quote of that date."""
    return rates.groupBy("currency", "rate_date").agg(F.max("eur_per_unit").alias("eur_per_unit"))


def stage_subscription_events(raw: DataFrame, keep_source: bool = False, extra: tuple[str, ...] = (),
                              amount_scale: int = 2, keep_wall_clock: bool = False) -> DataFrame:
    """Type the raw text fields of renewal events; repeats are kept.

    ``event_ts_utc`` is the logged wall clock minus its UTC offset, computed
    without the session time zone (``keep_wall_clock=True`` keeps the logged
    wall clock and drops the offset instead). Amounts keep cents;
    ``amount_scale=0`` rounds them to whole units. With ``keep_source`` the raw
    ``file_name`` is carried along for arrival-time analyses; ``extra`` columns
    pass through.
    """
    event_time = offset_time_to_utc("eventDateTime")
    if keep_wall_clock:
        as_utc = F.concat(F.substring("eventDateTime", 1, 20), F.lit(" +0000"))
        event_time = F.when(event_time.isNotNull(), offset_time_to_utc(as_utc))
    cols = [
        F.col("eventId").alias("event_id"),
        F.col("event").alias("event_name"),
        (F.lower("success") == F.lit("true")).alias("is_success"),
        F.col("clientCode").alias("client_code"),
        F.col("subscriptionId").alias("subscription_id"),
        F.col("invoiceId").alias("invoice_id"),
        F.col("currency").alias("currency_native"),
        F.col("amount").try_cast(f"decimal(18,{amount_scale})").cast("decimal(18,2)").alias("amount_native"),
        event_time.alias("event_ts_utc"),
        date_strict("invoiceDate").alias("invoice_date"),
        date_strict("paidFromDate").alias("paid_from_date"),
        date_strict("quotaFromDate").alias("quota_from_date"),
        date_strict("quotaToDate").alias("quota_to_date"),
        F.upper(F.coalesce(F.col("billingPeriod"), F.lit(""))).alias("billing_period_hint"),
        F.col("baseProduct").alias("base_product"),
        "phase",
        "hub",
    ]
    if keep_source:
        cols.append("file_name")
    return raw.select(*cols, *extra)


def successful_renewals(events: DataFrame) -> DataFrame:
    """Events whose success flag is true; the event name is not consulted."""
    return events.where(F.col("is_success"))


def failed_renewals(events: DataFrame) -> DataFrame:
    """Events whose success flag is false (unknown outcomes excluded)."""
    return events.where(~F.col("is_success"))


def dedupe_events(events_with_source: DataFrame) -> DataFrame:
    """One event per non-NULL event id, from the latest-arriving file.

    Exact re-deliveries collapse and a corrected re-send replaces the
    original. Input must carry ``file_name``.
    """
    keyed = events_with_source.where(F.col("event_id").isNotNull())
    return latest_per_key(keyed, ["event_id"], [F.col("file_name")],
                          payload=[c for c in EVENT_COLUMNS if c != "event_id"]).select(*EVENT_COLUMNS)


# --- fact steps ----------------------------------------------------------------

def enrich_with_clients(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join on exact client code; unknown clients keep NULL settings.

    The client table is a small reference table and is broadcast once its row
    count is proven small; an event of a client holding many rows then costs no
    shuffle.
    """
    return events.join(bounded_broadcast(clients.select(*CLIENT_COLUMNS)), "client_code", "left")


def with_recognition(df: DataFrame) -> DataFrame:
    """Add ``recognition_date`` and ``recognition_month``."""
    date = F.coalesce(F.col("quota_from_date"), F.col("paid_from_date"), F.col("invoice_date"),
                      local_date("event_ts_utc", "reporting_timezone"))
    return df.withColumn("recognition_date", date).withColumn("recognition_month", month_start("recognition_date"))


def span_days() -> Column:
    return F.datediff(F.col("quota_to_date"), F.col("quota_from_date"))


def billing_period() -> Column:
    """The hint when it is exactly MONTHLY, QUARTERLY or ANNUAL; else from the quota span."""
    span = span_days()
    return (
        F.when(F.col("billing_period_hint").isin(*BILLING_PERIODS), F.col("billing_period_hint"))
        .when(span.between(*QUARTERLY_SPAN), F.lit("QUARTERLY"))
        .when(span.between(*ANNUAL_SPAN), F.lit("ANNUAL"))
        .otherwise(F.lit("MONTHLY"))
    )


def with_billing_period(df: DataFrame) -> DataFrame:
    return df.withColumn("billing_period", billing_period())


def with_monthly_amount(df: DataFrame) -> DataFrame:
    """``mrr_native`` = amount / months of the period, rounded half up to 6 places."""
    months = F.when(F.col("billing_period") == "QUARTERLY", F.lit(3)).when(
        F.col("billing_period") == "ANNUAL", F.lit(12)).otherwise(F.lit(1)).cast("decimal(2,0)")
    return df.withColumn("mrr_native", (F.col("amount_native") / months).cast("decimal(18,6)"))


def attach_fx(df: DataFrame, fx_monthly: DataFrame, month_col: str = "recognition_month",
              rate_month_col: str = "fx_month") -> DataFrame:
    """Look up the native and reporting currency rates of the recognition month.

    Two left joins to one (small, broadcast) rate table keyed by currency and
    month. A missing rate stays NULL, even for EUR.
    """
    rates = bounded_broadcast(fx_monthly.select("currency", rate_month_col, "eur_per_unit"))
    native = rates.select(F.col("currency").alias("_n_cur"), F.col(rate_month_col).alias("_n_month"),
                          F.col("eur_per_unit").alias("eur_per_unit_native"))
    reporting = rates.select(F.col("currency").alias("_r_cur"), F.col(rate_month_col).alias("_r_month"),
                             F.col("eur_per_unit").alias("eur_per_unit_reporting"))
    out = df.join(native, (F.col("currency_native") == F.col("_n_cur")) & (F.col(month_col) == F.col("_n_month")),
                  "left")
    out = out.join(reporting, (F.col("reporting_currency") == F.col("_r_cur"))
                   & (F.col(month_col) == F.col("_r_month")), "left")
    return out.drop("_n_cur", "_n_month", "_r_cur", "_r_month")


def with_converted_amounts(df: DataFrame) -> DataFrame:
    """``mrr_eur`` and ``mrr_reporting_currency``, each rounded half up once.

    The product of two ``decimal(18,6)`` values is exact; dividing it as
    ``decimal(38,12)`` by the reporting rate yields scale 6 directly, so the
    quotient is rounded once from its exact value.
    """
    product = F.col("mrr_native") * F.col("eur_per_unit_native")
    reporting = (product.cast("decimal(38,12)") / F.col("eur_per_unit_reporting").cast("decimal(18,6)"))
    return (
        df.withColumn("mrr_eur", product.cast("decimal(28,6)"))
        .withColumn("mrr_reporting_currency",
                    F.when(F.col("eur_per_unit_reporting") > 0, reporting.cast("decimal(28,6)")))
    )


def enriched_outcomes(events: DataFrame, clients: DataFrame, success: bool = True) -> DataFrame:
    """Successful (or failed) events joined to their client settings."""
    chosen = successful_renewals(events) if success else failed_renewals(events)
    return enrich_with_clients(chosen, clients)


def mrr_rows(events: DataFrame, clients: DataFrame, fx_monthly: DataFrame, success: bool = True) -> DataFrame:
    """All fact steps, keeping every intermediate column."""
    df = enriched_outcomes(events, clients, success)
    df = with_recognition(df)
    df = with_billing_period(df)
    df = with_monthly_amount(df)
    df = attach_fx(df, fx_monthly)
    return with_converted_amounts(df)


def mrr_fact(events: DataFrame, clients: DataFrame, fx_monthly: DataFrame, success: bool = True,
             extra: tuple[str, ...] = ()) -> DataFrame:
    """The MRR fact: one row per successful renewal (``success=False``: per failed one)."""
    return mrr_rows(events, clients, fx_monthly, success).select(*FACT_COLUMNS, *extra)


def mrr_fact_daily_fx(events: DataFrame, clients: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The fact converted at the recognition date's own rate instead of the month's."""
    df = with_monthly_amount(with_billing_period(with_recognition(enriched_outcomes(events, clients))))
    daily = daily_fx_rates(fx_rates)
    df = attach_fx(df, daily, month_col="recognition_date", rate_month_col="rate_date")
    return with_converted_amounts(df).select(
        "client_code", "subscription_id", "invoice_id", "recognition_date", "currency_native", "mrr_native",
        "eur_per_unit_native", "eur_per_unit_reporting", "mrr_eur", "mrr_reporting_currency")


# --- marts -----------------------------------------------------------------------

def client_mrr_monthly(fact: DataFrame) -> DataFrame:
    """Client-facing MRR in reporting currency per client and month."""
    return fact.groupBy("client_code", "client_name", "reporting_currency", "recognition_month").agg(
        F.sum("mrr_reporting_currency").cast("decimal(38,6)").alias("mrr_reporting_currency"))


def consolidated_mrr_monthly_eur(fact: DataFrame) -> DataFrame:
    """Internal MRR in EUR per month; rows without a rate contribute nothing."""
    return fact.groupBy("recognition_month").agg(F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur"))


def mrr_by_client_month_eur(fact: DataFrame) -> DataFrame:
    return fact.groupBy("client_code", "recognition_month").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur"),
        F.count_if(F.col("mrr_eur").isNull()).alias("events_without_rate"),
    )


def mrr_by_product_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("base_product", "billing_period", "recognition_month").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur"),
    )


def at_risk_mrr_monthly_eur(failed_fact: DataFrame) -> DataFrame:
    return failed_fact.groupBy("recognition_month").agg(
        F.count(F.lit(1)).alias("failed_events"),
        F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur_at_risk"),
    )


def at_risk_mrr_by_client(failed_fact: DataFrame) -> DataFrame:
    return failed_fact.groupBy("client_code", "client_name", "reporting_currency", "recognition_month").agg(
        F.count(F.lit(1)).alias("failed_events"),
        F.sum("mrr_reporting_currency").cast("decimal(38,6)").alias("mrr_reporting_at_risk"),
    )


def active_subscriptions_monthly(fact: DataFrame) -> DataFrame:
    return fact.groupBy("client_code", "recognition_month").agg(
        F.countDistinct("subscription_id").alias("subscriptions"))


def approx_active_subscriptions(fact: DataFrame) -> DataFrame:
    """Approximate distinct subscriptions with mergeable HLL sketches."""
    return fact.groupBy("client_code", "recognition_month").agg(
        approx_distinct("subscription_id").alias("subscriptions_approx"))


PERCENTILE_ACCURACY = 10_000


def mrr_eur_quantiles(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("mrr_eur"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        fact.where(F.col("mrr_eur").isNotNull() & F.col("recognition_month").isNotNull())
        .groupBy("recognition_month")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("recognition_month", "events", F.col("_q")[0].cast("double").alias("p50_mrr_eur"),
                F.col("_q")[1].cast("double").alias("p90_mrr_eur"))
    )


def client_mrr_change(client_monthly: DataFrame) -> DataFrame:
    """Month-over-month change of each client's reporting-currency MRR.

    The previous value is taken only from the calendar month just before;
    a gap month gives NULL. The window runs over the aggregated client-month
    rows, one small partition per client.
    """
    rows = client_monthly.where(F.col("client_code").isNotNull() & F.col("recognition_month").isNotNull())
    w = Window.partitionBy("client_code", "client_name", "reporting_currency").orderBy("recognition_month")
    prev_month = F.lag("recognition_month").over(w)
    prev_value = F.lag("mrr_reporting_currency").over(w)
    previous = F.when(F.add_months(prev_month, 1) == F.col("recognition_month"), prev_value)
    return (
        rows.withColumn("previous_mrr", previous.cast("decimal(38,6)"))
        .withColumn("change", (F.col("mrr_reporting_currency") - F.col("previous_mrr")).cast("decimal(38,6)"))
        .select("client_code", "client_name", "reporting_currency", "recognition_month",
                "mrr_reporting_currency", "previous_mrr", "change")
    )


def renewal_outcomes_monthly(recognised: DataFrame) -> DataFrame:
    """Attempts, successes, failures and unknown outcomes per client and month."""
    counted = recognised.groupBy("client_code", "recognition_month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("is_success")).alias("successes"),
        F.count_if(~F.col("is_success")).alias("failures"),
        F.count_if(F.col("is_success").isNull()).alias("unknown"),
    )
    decided = F.col("successes") + F.col("failures")
    return counted.withColumn(
        "success_rate", F.when(decided > 0, F.col("successes").cast("double") / decided.cast("double")))


def missing_fx_months(attached: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """Currency-months that successful events need but the monthly rates lack.

    Each fact row needs its native and its reporting currency for its month; a
    row whose two currencies are equal needs the pair once, in both roles.
    """
    same = F.col("reporting_currency").eqNullSafe(F.col("currency_native"))
    native = F.struct(F.col("currency_native").alias("currency"), F.lit(True).alias("native"),
                      same.alias("reporting"))
    reporting = F.struct(F.col("reporting_currency").alias("currency"), F.lit(False).alias("native"),
                         F.lit(True).alias("reporting"))
    needs = F.filter(
        F.array(native, F.when(~same, reporting)),
        lambda n: n.isNotNull() & n["currency"].isNotNull())
    exploded = (
        attached.where(F.col("recognition_month").isNotNull())
        .select(F.col("recognition_month").alias("month"), "amount_native", F.explode(needs).alias("n"))
        .select(F.col("n.currency").alias("currency"), "month", F.col("n.native").alias("native"),
                F.col("n.reporting").alias("reporting"), "amount_native")
    )
    known = fx_monthly.select("currency", F.col("fx_month").alias("month"))
    missing = exploded.join(bounded_broadcast(known), ["currency", "month"], "left_anti")
    agg = missing.groupBy("currency", "month").agg(
        F.max("native").alias("_native"), F.max("reporting").alias("_reporting"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("native"), F.col("amount_native"))).cast("decimal(38,2)").alias("amount_native_total"),
    )
    role = (F.when(F.col("_native") & F.col("_reporting"), F.lit("both"))
            .when(F.col("_native"), F.lit("native")).otherwise(F.lit("reporting")))
    return agg.select("currency", "month", role.alias("role"), "events", "amount_native_total")


def unknown_client_events(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Event client codes that match no configured client (NULL codes included)."""
    unknown = events.join(bounded_broadcast(clients.select("client_code")), "client_code", "left_anti")
    return unknown.groupBy("client_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_success")).alias("successful"),
        F.min("event_ts_utc").alias("first_event_utc"),
        F.max("event_ts_utc").alias("last_event_utc"),
    )


def invoice_retries(deduped: DataFrame) -> DataFrame:
    """Invoices billed at least twice, with recovery and double-charge flags."""
    success_ts = F.when(F.col("is_success"), F.col("event_ts_utc"))
    failure_ts = F.when(~F.col("is_success"), F.col("event_ts_utc"))
    successes = F.count_if(F.col("is_success"))
    return (
        deduped.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min("subscription_id").alias("subscription_id"),
             F.count(F.lit(1)).alias("attempts"),
             F.count_if(~F.col("is_success")).alias("failures"),
             successes.alias("successes"),
             F.min("event_ts_utc").alias("first_attempt_utc"),
             F.max("event_ts_utc").alias("last_attempt_utc"),
             F.coalesce(F.max(success_ts) > F.min(failure_ts), F.lit(False)).alias("recovered"),
             (successes >= 2).alias("double_charged"))
        .where(F.col("attempts") >= 2)
    )


def arrival_month(file_name: Column | str = "file_name") -> Column:
    """First day of the month of the ``dt=yyyy-MM-dd`` folder an event arrived in."""
    return month_start(date_strict(path_value(file_name, "dt")))


def late_arriving_events(fact_with_source: DataFrame) -> DataFrame:
    """Fact rows that arrived after their recognition month, per (month, arrival month)."""
    return (
        fact_with_source.select("recognition_month", arrival_month().alias("arrival_month"), "mrr_eur")
        .where(F.col("recognition_month").isNotNull() & (F.col("recognition_month") < F.col("arrival_month")))
        .groupBy("recognition_month", "arrival_month")
        .agg(F.count(F.lit(1)).alias("late_events"), F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur"))
    )


def mrr_spread_monthly(fact: DataFrame) -> DataFrame:
    """EUR MRR spread over every month a payment covers.

    The fact books a quarterly or annual payment's monthly equivalent in its
    recognition month only. Here each fact row contributes its ``mrr_eur`` to
    each of the 1, 3 or 12 months starting at its recognition month, giving
    the revenue actually earned per calendar month.
    """
    months = F.col("_months")
    covered = (
        fact.where(F.col("recognition_month").isNotNull())
        .withColumn("_months", F.when(F.col("billing_period") == "QUARTERLY", F.lit(3))
                    .when(F.col("billing_period") == "ANNUAL", F.lit(12)).otherwise(F.lit(1)))
        .select("mrr_eur", F.explode(F.sequence(F.lit(0), months - 1)).alias("_k"), "recognition_month")
        .select(F.add_months("recognition_month", F.col("_k")).alias("revenue_month"), "mrr_eur")
    )
    return covered.groupBy("revenue_month").agg(
        F.count(F.lit(1)).alias("contributing_events"),
        F.sum("mrr_eur").cast("decimal(38,6)").alias("mrr_eur"))


def fx_rate_gaps(rates: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """Currency-months inside each currency's quoted range that have no quote.

    Rates are never carried forward, so every such month leaves revenue in
    that currency unconverted. Each gap is listed with the last earlier month
    that has a rate and how many months back it is.
    """
    bounds = fx_monthly.groupBy("currency").agg(F.min("fx_month").alias("_first"), F.max("fx_month").alias("_last"))
    months = bounds.select("currency", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")))
                           .alias("month"))
    known = fx_monthly.select("currency", F.col("fx_month").alias("month"))
    gaps = months.join(known, ["currency", "month"], "left_anti")
    w = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    with_last = months.join(known.withColumn("_has", F.lit(True)), ["currency", "month"], "left") \
        .withColumn("last_quoted_month", F.max(F.when(F.col("_has"), F.col("month"))).over(w))
    return gaps.join(with_last.select("currency", "month", "last_quoted_month"), ["currency", "month"]).select(
        "currency", "month", "last_quoted_month",
        F.months_between("month", "last_quoted_month").cast("int").alias("months_since_quote"))


MOVEMENTS = ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")


def paying(payments: DataFrame) -> DataFrame:
    """Successful renewals of a known subscription, currency and month that bring revenue."""
    return payments.where(F.col("subscription_id").isNotNull() & F.col("currency_native").isNotNull()
                          & F.col("recognition_month").isNotNull() & (F.col("mrr_native") > 0))


def covered_months(paid: DataFrame) -> DataFrame:
    """Each payment once for every ``month`` that it covers."""
    month = F.col("recognition_month")
    length = F.when(F.col("billing_period") == "QUARTERLY", 3).when(F.col("billing_period") == "ANNUAL", 12).otherwise(1)
    following = F.add_months(month, length)
    last = F.when(F.trunc("quota_to_date", "month") == following, following).otherwise(F.add_months(month, length - 1))
    return paid.withColumn("month", F.explode(F.sequence(month, last, F.expr("INTERVAL 1 MONTH"))))


def mrr_movements_monthly(payments: DataFrame) -> DataFrame:
    """How subscriptions move monthly recurring revenue from one month to the next, per currency.

    ``payments`` are successful renewals with recognition month, billing period,
    monthly amount and file name. Each covers its billing period, and the month
    after if its quota ends there; the latest payment that covers a month counts.
    """
    month = F.col("recognition_month")
    paid = paying(payments)
    covered = covered_months(paid)
    key = ["subscription_id", "currency_native", "month"]
    worth = latest_per_key(covered, key, [F.col(c) for c in ("recognition_month", "event_ts_utc", "file_name", "mrr_native")], payload=["mrr_native"])
    none = F.lit(0).cast("decimal(18,6)")
    both = worth.select(*key, none.alias("before"), F.col("mrr_native").alias("now")).union(
        worth.select("subscription_id", "currency_native", F.add_months("month", 1), F.col("mrr_native"), none))
    first = F.min("month").over(Window.partitionBy("subscription_id", "currency_native"))
    steps = both.groupBy(*key).agg(F.sum("before").alias("before"), F.sum("now").alias("now")).withColumn("first", first)
    before, now, rise = F.col("before"), F.col("now"), F.col("now") - F.col("before")
    amounts = [F.when((before == 0) & (F.col("month") == F.col("first")), now), F.when((before == 0) & (F.col("month") != F.col("first")), now),
               F.when((before > 0) & (rise > 0), rise), F.when((now > 0) & (rise < 0), -rise), F.when(now == 0, before)]
    span = paid.agg(F.min(month).alias("start"), F.max(month).alias("end"))
    total = {"opening_mrr": before, **dict(zip(MOVEMENTS, amounts)), "closing_mrr": now}
    return (steps.join(F.broadcast(span), F.col("month").between(F.col("start"), F.col("end"))).groupBy("currency_native", "month")
            .agg(*(F.coalesce(F.sum(v), F.lit(0)).cast("decimal(38,6)").alias(k) for k, v in total.items())))


def subscription_retention(payments: DataFrame) -> DataFrame:
    """How many subscriptions of each starting month are still paid for in every later month.

    ``payments`` are as for :func:`mrr_movements_monthly`. A subscription starts in
    the first month that a payment covers; one that lapsed and came back counts
    again. Every month up to the last recognition month has a row.
    """
    held = covered_months(paying(payments)).groupBy("subscription_id").agg(F.collect_set("month").alias("months"), F.max("recognition_month").alias("latest"))
    active = (held.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"), "latest")
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active"), F.max("latest").alias("latest")))
    cohorts = active.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"), F.max("latest").alias("latest"))
    end = F.max("latest").over(Window.partitionBy(F.lit(0)))  # one row per cohort
    months = cohorts.withColumn("end", end).withColumn("month", F.explode(F.sequence("cohort_month", "end", F.expr("INTERVAL 1 MONTH"))))
    size, left = F.try_element_at("by_month", F.col("cohort_month")), F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0).cast("long"))
    since = F.months_between("month", "cohort_month").cast("int")
    return months.select("cohort_month", "month", since.alias("months_since"), size.alias("subscriptions"), left.alias("active"), (left / size).alias("retention"))
