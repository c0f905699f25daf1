"""Money still open: claims against bills, and every patient's account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import AMOUNT, as_date, count_when, norm_code


def reconcile_claims(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Per bill what the insurer should cover, what it paid and what is open.

    One row per bill with a covered amount or a claim.  Claims for unknown bills
    stay, with an unknown open amount.  The latest claim goes by date, then id.
    """
    status = norm_code(F.col("claim_status"))
    per_bill = claims.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("claims"),
        count_when(status == "DENIED").alias("denied_claims"),
        F.max(F.struct("claim_date", "claim_id", status.alias("status")))["status"].alias("last_status"),
        F.sum("paid_amount").alias("paid_amount"),
    )
    known = bills.select(
        "bill_id", F.lit(True).alias("known"),
        F.coalesce("insurance_covered", F.lit(0).cast("decimal(10,2)")).alias("insurance_covered"),
    )
    paid = F.coalesce("paid_amount", F.lit(0)).cast(AMOUNT)
    return (
        known.join(per_bill, "bill_id", "full")
        .where((F.col("insurance_covered") > 0) | F.col("claims").isNotNull())
        .select(
            "bill_id",
            F.coalesce("known", F.lit(False)).alias("bill_known"),
            "insurance_covered",
            F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
            F.coalesce("denied_claims", F.lit(0)).cast("bigint").alias("denied_claims"),
            "last_status",
            paid.alias("paid_amount"),
            (F.col("insurance_covered") - paid).cast(AMOUNT).alias("open_amount"),
        )
    )


def _with_totals(entries: DataFrame, **amounts: Column) -> DataFrame:
    """Add running totals of ``amounts`` for each patient, by date, then bill, a charge before its payment.

    A day's entries are added up on top of the totals of the days before, so one
    patient with very many bills is spread over many tasks.
    """
    entries = entries.withColumns({f"_{name}": amount for name, amount in amounts.items()})
    days = entries.groupBy("patient_id", "entry_date").agg(*[F.sum(f"_{name}").alias(f"_{name}_day") for name in amounts])
    earlier = Window.partitionBy("patient_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    brought = [F.coalesce(F.sum(f"_{name}_day").over(earlier), F.lit(0)).alias(f"_{name}_before") for name in amounts]
    so_far = Window.partitionBy("patient_id", "entry_date").orderBy("bill_id", "entry").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = entries.join(days.select("patient_id", "entry_date", *brought), ["patient_id", "entry_date"])
    totals = {name: (F.col(f"_{name}_before") + F.sum(f"_{name}").over(so_far)).cast(AMOUNT) for name in amounts}
    return joined.withColumns(totals).select(*[c for c in entries.columns if c[1:] not in amounts], *amounts)


def patient_account_ledger(bills: DataFrame) -> DataFrame:
    """Charges and payments of every patient with the balance after each.

    Written-off bills are left out, as nothing is owed on them.  Entries go by
    date, then bill, a charge before its payment.
    """
    owed = bills.where(~norm_code(F.col("bill_status")).eqNullSafe("WRITTEN_OFF"))
    charge = F.struct(
        F.col("bill_date").alias("entry_date"), F.lit("charge").alias("entry"),
        F.col("patient_responsibility").cast("decimal(10,2)").alias("amount"),
    )
    payment = F.struct(
        F.coalesce("payment_date", "bill_date").alias("entry_date"), F.lit("payment").alias("entry"),
        (-F.col("paid_amount")).cast("decimal(10,2)").alias("amount"),
    )
    rows = F.when(F.col("paid_amount") != 0, F.array(charge, payment)).otherwise(F.array(charge))
    entries = owed.select("patient_id", "bill_id", F.explode(rows).alias("e")).select("patient_id", "bill_id", "e.*")

    return _with_totals(entries, balance=F.col("amount")).select(
        "patient_id", "entry_date", "bill_id", "entry", "amount", "balance"
    )


#: Width of the ranges of running totals in which charges look for their last payment.
RANGE_AMOUNT = 10_000


def allocate_payments(ledger: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Pay each patient's oldest charges first: what is open on every charge, and when it was settled.

    ``ledger`` is a :func:`patient_account_ledger`; what counts is the sign of an
    amount.  A charge spans a range of the patient's total charges.  The credit that
    pays its last cent is the first one up to which credits reach the end of that
    range.  Returns one row per charge; ``settled_on`` is NULL while anything is open.
    """
    zero, amount = F.lit(0).cast("decimal(10,2)"), F.col("amount")
    flows = _with_totals(ledger.where("amount <> 0"), charged=F.greatest(amount, zero), credited=F.greatest(-amount, zero))
    is_credit = amount < 0
    reach = F.when(is_credit, F.col("credited")).otherwise(F.col("charged"))
    flows = flows.withColumns({"reach": reach, "part": F.floor(reach / RANGE_AMOUNT), "is_credit": is_credit})
    flows = flows.withColumn("paid_on", F.when(is_credit, F.col("entry_date")))

    # The next credit within the range, else the first one of a later range.
    backwards = Window.partitionBy("patient_id", "part").orderBy(F.desc("reach"), F.desc("is_credit"))
    within = F.last("paid_on", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    parts = flows.groupBy("patient_id", "part").agg(
        F.min_by("entry_date", F.when(F.col("is_credit"), F.col("reach"))).alias("first_paid_on"),
        F.max("credited").alias("credited_so_far"),
    )
    later = Window.partitionBy("patient_id").orderBy(F.desc("part"))
    parts = parts.select(
        "patient_id", "part",
        F.last("first_paid_on", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("later_paid_on"),
        F.max("credited_so_far").over(Window.partitionBy("patient_id")).alias("all_credits"),
    )
    charges = flows.withColumn("within", within).where(~F.col("is_credit")).join(parts, ["patient_id", "part"])
    still_open = F.least(amount, F.greatest(F.col("charged") - F.col("all_credits"), zero)).cast(AMOUNT)
    settled = F.greatest("entry_date", F.coalesce("within", "later_paid_on"))
    until = F.coalesce("settled_on", F.lit(as_date(as_of)))
    return charges.withColumn("open_amount", still_open).withColumn(
        "settled_on", F.when(F.col("open_amount") == 0, settled)
    ).select(
        "patient_id", "bill_id", "entry", "entry_date", "amount", "open_amount", "settled_on",
        F.greatest(F.datediff(until, "entry_date"), F.lit(0)).alias("days_open"),
    )


# Reference SQL (DuckDB) over the source extracts.
RECONCILE_CLAIMS_SQL = """
SELECT bill_id, b.bill_id IS NOT NULL AS bill_known,
       CASE WHEN b.bill_id IS NOT NULL THEN coalesce(b.insurance_covered, 0) END AS insurance_covered,
       count(c.claim_id) AS claims,
       count(*) FILTER (WHERE upper(trim(c.claim_status)) = 'DENIED') AS denied_claims,
       last(upper(trim(c.claim_status)) ORDER BY c.claim_date, c.claim_id) AS last_status,
       coalesce(sum(c.paid_amount), 0) AS paid_amount,
       CASE WHEN b.bill_id IS NOT NULL THEN coalesce(b.insurance_covered, 0) END - coalesce(sum(c.paid_amount), 0)
FROM bills b FULL JOIN claims c USING (bill_id)
GROUP BY bill_id, b.bill_id, b.insurance_covered
HAVING count(c.claim_id) > 0 OR b.insurance_covered > 0
"""
PATIENT_ACCOUNT_LEDGER_SQL = """
WITH owed AS (SELECT * FROM bills WHERE upper(trim(bill_status)) IS DISTINCT FROM 'WRITTEN_OFF'),
entries AS (
  SELECT patient_id, bill_date AS entry_date, bill_id, 'charge' AS entry, patient_responsibility AS amount FROM owed
  UNION ALL
  SELECT patient_id, coalesce(payment_date, bill_date), bill_id, 'payment', -paid_amount FROM owed WHERE paid_amount <> 0)
SELECT *, sum(amount) OVER (PARTITION BY patient_id ORDER BY entry_date, bill_id, entry ROWS UNBOUNDED PRECEDING)
FROM entries
"""
