"""Summary tables over the star: per provider, per month, per plan, per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import AMOUNT, count_when, mean, percent, rounded_quotient


def _outcome_counts():
    return [
        F.count(F.lit(1)).alias("total_appointments"),
        count_when(F.col("is_completed") == "Y").alias("completed_count"),
        count_when(F.col("is_noshow") == "Y").alias("noshow_count"),
        count_when(F.col("is_cancelled") == "Y").alias("cancelled_count"),
    ]


def provider_specialty_summary(
    fact_appointments: DataFrame, dim_provider: DataFrame, dim_specialty: DataFrame
) -> DataFrame:
    """Appointment outcomes per current provider version and specialty.

    Facts bound to closed provider versions drop out, as the join is to
    current versions only.  Facts are aggregated per key pair before the
    dimension names are attached.
    """
    return named_outcomes(provider_outcomes(fact_appointments), dim_provider, dim_specialty)


def provider_outcomes(fact_appointments: DataFrame) -> DataFrame:
    """Counts of appointment outcomes per provider version and specialty."""
    return fact_appointments.groupBy("provider_key", "specialty_key").agg(*_outcome_counts())


def named_outcomes(outcomes: DataFrame, dim_provider: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """The provider summary from :func:`provider_outcomes`."""
    providers = dim_provider.where(F.col("current_flag") == "Y").select("provider_key", "provider_name")
    specialties = dim_specialty.select("specialty_key", "specialty_name")
    return outcomes.join(providers, "provider_key").join(specialties, "specialty_key").select(
        "provider_key", "specialty_key", "provider_name", "specialty_name", "total_appointments",
        "completed_count", "noshow_count", "cancelled_count",
        percent(F.col("completed_count"), F.col("total_appointments")).alias("completion_rate"),
    )


def monthly_visit_summary(fact_visits: DataFrame) -> DataFrame:
    """Visits per calendar month: distinct patient versions, visit count,
    average and total service amount."""
    return month_totals(patient_month_visits(fact_visits))


def patient_month_visits(fact_visits: DataFrame) -> DataFrame:
    """Visits and their service amount per month and patient version."""
    return fact_visits.groupBy("year_month", "patient_key").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("total_service_amount").cast(AMOUNT).alias("amount")
    )


def month_totals(patient_months: DataFrame) -> DataFrame:
    """The monthly visit summary from :func:`patient_month_visits`, which has one row for each patient."""
    agg = patient_months.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("unique_patients"), F.sum("visits").alias("total_visits"), F.sum("amount").alias("_total")
    )
    return agg.select(
        F.to_date(F.concat(F.col("year_month"), F.lit("-01"))).alias("month_start"),
        "year_month", "unique_patients", "total_visits",
        mean(F.col("_total"), F.col("total_visits")).alias("avg_visit_amount"),
        F.col("_total").cast(AMOUNT).alias("total_visit_revenue"),
    )


def plan_amounts(fact_bills_monthly: DataFrame, *by: str) -> DataFrame:
    """Snapshot rows with a positive billed amount per plan, and their billed, covered and paid totals."""
    return fact_bills_monthly.where(F.col("total_bill_amount") > 0).groupBy("insurance_key", *by).agg(
        F.count(F.lit(1)).alias("total_bills"),
        F.sum("total_bill_amount").cast(AMOUNT).alias("total_amount"),
        F.sum("total_insurance_covered").cast(AMOUNT).alias("insurance_amount"),
        F.sum("total_paid_amount").cast(AMOUNT).alias("paid_amount"),
    )


def _with_payment_rate(amounts: DataFrame) -> DataFrame:
    """Add patient payments per 100 of the insurer's share (NULL when that is 0)."""
    rate = rounded_quotient(F.col("paid_amount"), F.col("insurance_amount"), factor=100)
    return amounts.withColumn("payment_rate", F.when(F.col("insurance_amount") != 0, rate).cast(AMOUNT))


def insurance_summary(fact_bills_monthly: DataFrame, dim_insurance: DataFrame) -> DataFrame:
    """Snapshot rows with a positive billed amount per plan; ``payment_rate``
    relates patient payments to the insurer's share (NULL when it is 0)."""
    return named_plan_amounts(plan_amounts(fact_bills_monthly), dim_insurance)


def named_plan_amounts(amounts: DataFrame, dim_insurance: DataFrame) -> DataFrame:
    """The plan summary from :func:`plan_amounts`."""
    plans = dim_insurance.select("insurance_key", "plan_name")
    return _with_payment_rate(amounts).join(plans, "insurance_key").select(
        "insurance_key", "plan_name", "total_bills", "total_amount", "insurance_amount", "payment_rate"
    )


def plan_month_summary(fact_bills_monthly: DataFrame, dim_insurance: DataFrame) -> DataFrame:
    """The amounts of :func:`insurance_summary` per plan and month."""
    return _with_payment_rate(plan_amounts(fact_bills_monthly, "year_month")).join(
        dim_insurance.select("insurance_key"), "insurance_key", "left_semi"
    ).select("insurance_key", "year_month", "total_amount", "insurance_amount", "payment_rate")


def _outcomes(fact_appointments: DataFrame, *by: str) -> DataFrame:
    rate = percent(F.col("completed_count"), F.col("total_appointments"))
    return fact_appointments.groupBy(*by).agg(*_outcome_counts()).withColumn("completion_rate", rate)


def provider_month_summary(fact_appointments: DataFrame) -> DataFrame:
    """Appointment outcomes per provider version and month."""
    return _outcomes(fact_appointments, "provider_key", "year_month")


def day_summary(fact_appointments: DataFrame) -> DataFrame:
    """Appointment outcomes of the whole clinic per day."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return _outcomes(fact_appointments, "date_key").withColumn("calendar_date", day).drop("date_key")


def period_summary(fact_appointments: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Appointment outcomes per specialty code and calendar quarter ``YYYY-Qn``."""
    year = (F.col("date_key") / 10000).cast("int")
    month = ((F.col("date_key") / 100).cast("int") % 100)
    quarter = F.concat(year.cast("string"), F.lit("-Q"), (F.floor((month - 1) / 3) + 1).cast("int").cast("string"))
    per_pair = fact_appointments.withColumn("quarter", quarter).groupBy("specialty_key", "quarter").agg(
        *_outcome_counts()
    )
    joined = per_pair.join(dim_specialty.select("specialty_key", "specialty_code"), "specialty_key")
    agg = joined.groupBy("specialty_code", "quarter").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("total_appointments", "completed_count", "noshow_count", "cancelled_count")]
    )
    return agg.select(
        "specialty_code", "quarter", "total_appointments", "completed_count", "noshow_count",
        "cancelled_count", percent(F.col("completed_count"), F.col("total_appointments")).alias("completion_rate"),
    )


def appointment_cube(fact_appointments: DataFrame) -> DataFrame:
    """Appointment outcomes and distinct patients per provider, specialty and clinic, each by month, quarter and overall.

    All nine levels come from one pass over the facts; ``member_level`` and
    ``period_level`` say which one a row belongs to.  Each patient's rows are put in
    the order of each kind of member once, to mark where the patient is new to a member
    and period.  These marks add up like any other measure, so the levels are built from
    monthly sums and not from patients.
    """

    def quarter(month: F.Column) -> F.Column:
        return F.concat(F.substring(month, 1, 5), F.lit("Q"), F.ceil(F.substring(month, 6, 2).cast("int") / 3))

    members = {"provider": ["provider_key"], "specialty": ["specialty_key"], "clinic": []}
    periods = {"month": ["year_month"], "quarter": ["quarter"], "all": []}
    # A patient's appointments in a month are counted once, not on every level.
    counts = fact_appointments.groupBy("provider_key", "specialty_key", "year_month", "patient_key").agg(*_outcome_counts())
    measures = ("total_appointments", "completed_count", "noshow_count", "cancelled_count")
    keys = ["provider_key", "specialty_key", "year_month", "quarter"]
    month = F.col("year_month")
    for member, of in members.items():
        order = Window.partitionBy("patient_key").orderBy(*of, month)
        before = F.lag(month).over(order)
        other = F.lag("patient_key").over(order).isNull()
        for key in of:
            other = other | ~F.col(key).eqNullSafe(F.lag(key).over(order))
        # The longest period in which the patient is new to the member; it is new in the shorter ones, too.
        new = F.when(other, 3).when(~quarter(month).eqNullSafe(quarter(before)), 2).when(~month.eqNullSafe(before), 1)
        counts = counts.withColumn(f"new_to_{member}", F.when(F.col("patient_key").isNotNull(), new))
    patients = {
        f"{member}_{period}": count_when(F.col(f"new_to_{member}") >= length)
        for member in members for length, period in enumerate(periods, start=1)
    }
    monthly = counts.groupBy("provider_key", "specialty_key", "year_month").agg(
        *[F.sum(c).alias(c) for c in measures], *[count.alias(name) for name, count in patients.items()]
    )

    def level(names: dict[str, list[str]]) -> F.Column:
        first, second, rest = names
        return F.when(F.grouping(names[first][0]) == 0, first).when(F.grouping(names[second][0]) == 0, second).otherwise(rest)

    levels = monthly.withColumn("quarter", quarter(month)).groupingSets(
        [member + period for member in members.values() for period in periods.values()], *keys
    ).agg(
        level(members).alias("member_level"), level(periods).alias("period_level"),
        *[F.sum(c).alias(c) for c in (*measures, *patients)],
    )
    own = F.concat_ws("_", "member_level", "period_level")
    unique_patients = F.coalesce(*[F.when(own == c, F.col(c)) for c in patients])
    return levels.select(
        "member_level", F.coalesce("provider_key", "specialty_key").alias("member_key"),
        "period_level", F.coalesce("year_month", "quarter").alias("period"), *measures,
        percent(F.col("completed_count"), F.col("total_appointments")).alias("completion_rate"),
        unique_patients.alias("unique_patients"),
    )
