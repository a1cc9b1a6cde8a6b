"""Payables across documents: reconciliations, accruals, cash forecast and
process paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.aging import DEFAULT_AS_OF, as_date
from ledgerline.functions.dates import parse_date
from ledgerline.functions.money import RATE, TOTAL, parse_amount, round_half_up
from ledgerline.functions.text import clean_id, upper_code

DIFFERENCE = "decimal(26,2)"


def control_reconciliation(fact_invoice: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Invoices whose balance by status (all or nothing) differs from their balance
    by payments, with the first finding that explains it.

    Payments are summed per invoice before the join, so an invoice stays one row."""
    paid = fact_payment.groupBy("invoice_id").agg(
        F.sum("amount_paid_usd").cast(TOTAL).alias("paid_usd"), F.sum("amount_paid").cast(TOTAL).alias("paid"),
        F.min("currency").alias("low"), F.max("currency").alias("high"))
    j = fact_invoice.join(paid, "invoice_id", "left")
    unpaid = F.col("status") == "Unpaid"
    by_status = F.when(unpaid, F.col("amount_usd")).otherwise(0).cast("decimal(15,2)")
    by_payments = (F.col("amount_usd") - F.coalesce("paid_usd", F.lit(0))).cast(TOTAL)
    finding = (F.when((F.col("low") != F.col("currency")) | (F.col("high") != F.col("currency")), "CURRENCY_DIFFERS")
                .when(F.col("status") == "Unknown", "UNKNOWN_STATUS").when(F.col("paid").isNull(), "NO_PAYMENT")
                .when(F.col("paid") > F.col("amount"), "OVERPAID").when(F.col("paid") < F.col("amount"), "PART_PAID")
                .when(unpaid, "PAID_BUT_OPEN").otherwise("ROUNDING"))
    return j.select("invoice_id", "vendor_id", "status", by_status.alias("status_balance_usd"),
                    by_payments.alias("payment_balance_usd"),
                    (by_status - by_payments).cast(DIFFERENCE).alias("difference_usd"),
                    finding.alias("finding")).where("difference_usd <> 0")


def cash_requirements(fact_invoice: DataFrame, fact_payment: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cash that unpaid invoices will need per week (its Monday) and currency.

    An invoice is expected to be paid on its due date plus the vendor's usual
    delay, the lower median of its payments' days after their due date, but not
    before ``as_of``.  Vendors never paid take the delay over all payments."""
    due = fact_invoice.select("invoice_id", "due_date")
    late = fact_payment.select("invoice_id", "vendor_id", "payment_date").join(due, "invoice_id").select(
        "vendor_id", F.datediff("payment_date", "due_date").alias("late"))
    median = "cast(percentile_disc(0.5) within group (order by late) as int)"
    usual = late.groupBy("vendor_id").agg(F.expr(median).alias("delay"))
    # One row over all payments.
    overall = late.agg(F.coalesce(F.expr(median), F.lit(0)).alias("any_delay"))
    j = fact_invoice.where("status = 'Unpaid'").join(usual, "vendor_id", "left").crossJoin(F.broadcast(overall))
    expected = F.greatest(F.date_add("due_date", F.coalesce("delay", "any_delay")), as_date(as_of))
    return (j.groupBy(F.trunc(expected, "week").alias("week_start"), "currency")
             .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(TOTAL).alias("amount"),
                  F.sum("amount_usd").cast(TOTAL).alias("amount_usd")).orderBy("week_start", "currency"))


STEPS = ("Ordered", "Received", "Invoiced", "Paid")


def purchase_paths(fact_po: DataFrame, fact_invoice: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Paths that purchases take from order to payment, with how many take each,
    their value and duration.

    A case is an order with its invoices and payments, or an invoice without a
    known order with its payments.  Equal steps of one day are counted before a
    case's steps are put in order, so a case billed every day stays short.

    There are several steps to every document, so each travels as one number: its
    day, its place in ``STEPS`` and how often it occurs, which sorts as they do."""
    def order(column: str = "po_id") -> Column:
        return F.concat(F.lit("order "), column)

    def packed(date: str, number: Column, n: Column = F.lit(1)) -> Column:
        return F.shiftleft((F.unix_date(date) * 4 + number).cast("long"), 31) + n

    alone = F.concat(F.lit("invoice "), "invoice_id")
    billed = fact_invoice.select("invoice_id", F.coalesce(order(), alone).alias("case"), F.col("invoice_date").alias("day"),
                                 F.lit(2).alias("step"), (F.col("amount_usd") * 100).cast("long").alias("cents"))
    paid = fact_payment.select("invoice_id", F.col("payment_date").alias("day")).join(
        billed.select("invoice_id", "case"), "invoice_id").select(
            "invoice_id", "case", "day", F.lit(3).alias("step"), F.lit(0).cast("long").alias("cents"))
    known = fact_po.select(order().alias("case"), F.lit(True).alias("known"))
    documents = billed.unionByName(paid).join(known, "case", "left").withColumn(
        "case", F.when(F.col("known"), F.col("case")).otherwise(alone))
    per_day = documents.groupBy("case", "day", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"))
    ordered = fact_po.select(order().alias("case"), F.explode(F.array_compact(F.array(
        packed("po_date", F.lit(0)), packed("goods_receipt_date", F.lit(1))))).alias("step"), F.lit(0).cast("long").alias("cents"))
    # Few steps of a case are in one place before this, so they are moved first and then put together.
    cases = (per_day.select("case", packed("day", F.col("step"), F.col("n")).alias("step"), "cents").unionByName(ordered)
                    .repartition("case").groupBy("case")
                    .agg(F.sort_array(F.collect_list("step")).alias("steps"), F.sum("cents").alias("cents")))
    days = F.shiftright(F.element_at("steps", -1), 33) - F.shiftright(F.element_at("steps", 1), 33)
    # Names are written once for all cases with the same steps.
    alike = (cases.groupBy(F.transform("steps", lambda s: s.bitwiseAND((1 << 33) - 1)).alias("steps"))
                  .agg(F.count(F.lit(1)).alias("cases"), F.sum(F.col("cents").cast("decimal(20,0)")).alias("cents"),
                       F.sum(days).alias("days"), F.max(days).alias("max_days")))
    names = F.flatten(F.transform("steps", lambda s: F.array_repeat(
        F.element_at(F.array(*map(F.lit, STEPS)), (F.shiftright(s, 31) + 1).cast("int")),
        s.bitwiseAND((1 << 31) - 1).cast("int"))))
    return (alike.groupBy(F.array_join(names, " > ").alias("path"))
                 .agg(F.sum("cases").alias("cases"), (F.sum("cents") / 100).cast(TOTAL).alias("invoiced_usd"),
                      round_half_up(F.sum("days").cast("decimal(20,0)") / F.sum("cases"), 1, "decimal(12,1)").alias("avg_days"),
                      F.max("max_days").cast("int").alias("max_days")))


def statement_lines(raw: DataFrame) -> DataFrame:
    """Vendor statement lines, typed; repeated lines count once.  An unreadable
    date or amount fails the job."""
    def required(value: Column, name: str) -> Column:
        return F.coalesce(value, F.raise_error(F.concat(F.lit(f"unreadable {name} in line "), "line_id")).cast(
            "date" if name == "date" else "decimal(15,2)"))

    ref = F.upper(F.trim("invoice_ref"))
    return raw.distinct().select(
        clean_id("vendor_id").alias("vendor_id"), required(parse_date("statement_date"), "date").alias("statement_date"),
        F.nullif(ref, F.lit("")).alias("invoice_ref"), required(parse_amount("amount"), "amount").alias("amount"),
        upper_code("currency").alias("currency"))


def statement_reconciliation(statements: DataFrame, silver_invoices: DataFrame) -> DataFrame:
    """The open items of every vendor's latest statement against our unpaid
    invoices: one row per item with how it matches, and one per unpaid invoice that
    the statement should list but doesn't."""
    lines = statement_lines(statements)
    latest = lines.groupBy("vendor_id").agg(F.max("statement_date").alias("statement_date"))
    items = (lines.join(latest, ["vendor_id", "statement_date"])
                  .groupBy("vendor_id", "statement_date", "invoice_ref", "currency")
                  .agg(F.sum("amount").cast(TOTAL).alias("statement_amount")))
    ledger = silver_invoices.select("vendor_id", F.col("invoice_id").alias("invoice_ref"), "status", "invoice_date",
                                    F.col("amount").alias("invoice_amount"), F.col("currency").alias("billed_in"))
    same_currency = F.col("currency") == F.col("billed_in")
    matched = (F.when(F.col("invoice_ref").isNull(), "NO_REFERENCE").when(F.col("status").isNull(), "NOT_IN_LEDGER")
                .when(F.col("status") != "Unpaid", "NOT_UNPAID")
                .when(same_currency & (F.col("statement_amount") == F.col("invoice_amount")), "MATCHED")
                .otherwise("AMOUNT_DIFFERS"))
    columns = ["vendor_id", "statement_date", "invoice_ref", "currency", "statement_amount", "invoice_amount"]
    listed = items.join(ledger, ["vendor_id", "invoice_ref"], "left").select(
        *columns, F.when(same_currency, F.col("statement_amount") - F.col("invoice_amount")).cast(DIFFERENCE)
        .alias("difference"), matched.alias("match_result"))
    missing = (ledger.where("status = 'Unpaid'").join(latest, "vendor_id").where("invoice_date <= statement_date")
                     .join(items.select("vendor_id", "invoice_ref"), ["vendor_id", "invoice_ref"], "left_anti")
                     .withColumn("currency", F.col("billed_in"))
                     .withColumn("statement_amount", F.lit(None).cast(TOTAL))
                     .select(*columns, F.lit(None).cast(DIFFERENCE).alias("difference"),
                             F.lit("NOT_ON_STATEMENT").alias("match_result")))
    return listed.unionByName(missing)


def received_not_invoiced(fact_po: DataFrame, fact_invoice: DataFrame, dim_vendor: DataFrame,
                          rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accruals at every month end up to ``as_of``, per vendor category: received
    orders whose amount exceeds what was invoiced on them by then, the excess in
    USD, and the part of it received more than 90 days before.

    An order's excess changes only in months that invoice it.  Those changes are
    summed per category and month, and the balance is their running sum, so no order
    is looked at once per month.  A credit note may open an order again."""
    last = F.add_months(F.trunc(F.date_add(as_date(as_of), 1), "month"), -1)
    orders = (fact_po.where("goods_receipt_date is not null")
                     .join(rates.select(F.col("currency_code").alias("currency"), "rate_to_usd"), "currency")
                     .select("po_id", "vendor_key", "po_amount", "rate_to_usd",
                             F.trunc("goods_receipt_date", "month").alias("since"),
                             F.trunc(F.date_add("goods_receipt_date", 91), "month").alias("old_since")))
    # At most one row per order and month, however often an order is billed.
    billed = fact_invoice.where("po_id is not null").groupBy("po_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.sum("amount").cast(TOTAL).alias("billed"))
    steps = orders.withColumns({"month": F.col("since"), "billed": F.lit(0).cast(TOTAL)}).unionByName(
        orders.join(billed, "po_id").withColumn("month", F.greatest("month", "since")))
    by_month = Window.partitionBy("po_id").orderBy("month")
    # Steps of one month share its total, so only the first of them is a change.
    excess = F.greatest(F.col("po_amount") - F.sum("billed").over(by_month), F.lit(0))
    states = (steps.withColumn("excess", excess.cast(TOTAL))
                   .withColumn("usd", round_half_up(F.col("excess").cast("decimal(20,2)") * F.col("rate_to_usd").cast(RATE), 2, TOTAL))
                   .withColumn("n", (F.col("excess") > 0).cast("long")))
    changes = states.select(
        "vendor_key", "month", F.greatest("month", "old_since").alias("old_month"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(by_month), F.lit(0))).alias(c) for c in ("n", "usd")])
    none = F.lit(0).cast("decimal(26,2)")
    dated = changes.where("n != 0 or usd != 0").select("vendor_key", F.inline(F.array(
        F.struct("month", "n", "usd", none.alias("old_usd")),
        F.struct(F.col("old_month").alias("month"), F.lit(0).cast("long").alias("n"), none.alias("usd"),
                 F.col("usd").alias("old_usd"))))).where(F.col("month") <= last)
    sums = [F.sum(c).alias(c) for c in ("n", "usd", "old_usd")]
    per = (dated.groupBy("vendor_key", "month").agg(*sums)
                .join(dim_vendor.select("vendor_key", "category"), "vendor_key", "left")
                .groupBy("category", "month").agg(*sums))
    # One row per category and calendar month.
    so_far = Window.partitionBy("category").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), last)
    balance = per.select("category", "month", until.alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("n", "usd", "old_usd")])
    return balance.where("n > 0").select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "category", "n", "usd", "old_usd").select(
        F.last_day("month").alias("month_end"), "category", F.col("n").alias("open_orders"),
        F.col("usd").cast(TOTAL).alias("accrued_usd"), F.col("old_usd").cast(TOTAL).alias("over_90_days_usd"))
