"""Payment run, balance history, dashboard pages and duplicate counts against
direct computations; all invoices are made up for the tests."""

import calendar
import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import measures, payables, reports
from ledgerline.operators.contracts import CONTRACTS
from ledgerline.operators.matching import duplicate_partners
from ledgerline.sources.extracts import RAW_SCHEMAS

D = dt.date
ONE = Decimal("1.00")


def _fact(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = CONTRACTS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(12)
    day = D(2024, 11, 1)
    invoices = []
    for i in range(700):
        hot = i < 250
        invoices.append({
            "invoice_id": f"I{rng.randrange(10**6):06d}{i}", "vendor_id": "V1" if hot else f"V{rng.randrange(2, 9)}",
            "vendor_key": rng.randrange(1, 7), "amount": Decimal(10 if hot else rng.randrange(10, 14)),
            "amount_usd": Decimal(rng.randrange(-200, 2000)) / 100, "currency": "EUR",
            "invoice_date": day + dt.timedelta(rng.randrange(420)), "status": rng.choice(["Paid", "Unpaid", "Other"]),
            "po_id": rng.choice([None, *[f"P{n}" for n in range(90)]])})
        invoices[-1]["due_date"] = invoices[-1]["invoice_date"] + dt.timedelta(rng.choice([-5, 15, 30, 60]))
    payments = [{"payment_id": f"Q{n}", "invoice_id": i["invoice_id"], "vendor_key": i["vendor_key"],
                 "amount_paid_usd": Decimal(rng.randrange(1, 3000)) / 100, "days_to_pay": rng.randrange(90),
                 "payment_date": i["invoice_date"] + dt.timedelta(rng.randrange(-3, 200))}
                for n, i in enumerate(rng.choices(invoices, k=400))]
    orders = [{"po_id": f"P{n}", "po_amount": Decimal(rng.choice([0, 30, 60])), "vendor_key": 1 + n % 6,
               "po_date": day, "goods_receipt_date": rng.choice([None, day])} for n in range(70)]
    vendors = [{"vendor_key": k, "vendor_id": f"V{k}", "vendor_name": f"N{k}", "category": "ab"[k % 2],
                "region": "xyz"[k % 3]} for k in range(1, 7)]
    rows = {"fact_invoice": invoices, "fact_payment": payments, "fact_purchase_order": orders, "dim_vendor": vendors}
    return rows, {name: _fact(spark, name, r).cache() for name, r in rows.items()}


def _pairs(invoices):
    groups = defaultdict(list)
    for i in invoices:
        groups[i["vendor_id"], i["amount"]].append(i)
    for group in groups.values():
        for a, b in combinations(sorted(group, key=lambda i: i["invoice_id"]), 2):
            if abs((a["invoice_date"] - b["invoice_date"]).days) <= 3:
                yield a, b


def test_partners_are_those_of_all_pairs(spark, data):
    rows, facts = data
    later, earlier, paid = Counter(), Counter(), Counter()
    for a, b in _pairs(rows["fact_invoice"]):
        later[a["invoice_id"]] += 1
        earlier[b["invoice_id"]] += 1
        paid[a["invoice_id"]] += b["status"] == "Paid"
        paid[b["invoice_id"]] += a["status"] == "Paid"
    partners = duplicate_partners(facts["fact_invoice"])
    found = {r["invoice_id"]: (r["later_partners"], r["earlier_partners"], r["paid_partners"], r["unpaid_partners"])
             for r in partners.collect()}
    assert found == {i: (later[i], earlier[i], paid[i], later[i] + earlier[i] - paid[i])
                     for i in later.keys() | earlier.keys()}
    by_vendor = dict(partners.groupBy("vendor_id").agg(F.sum("later_partners")).collect())
    assert by_vendor["V1"] == sum(a["vendor_id"] == "V1" for a, _ in _pairs(rows["fact_invoice"]))

    kept = [(a, b) for a, b in _pairs(rows["fact_invoice"]) if a["vendor_key"] in (1, 4)]
    risk = measures.risk_kpis(facts["fact_invoice"], facts["fact_purchase_order"], facts["dim_vendor"], {"region": ["y"]}).first()
    assert risk["duplicate_pair_count"] == len(kept)
    assert risk["duplicate_exposure"] == sum(a["amount_usd"] for a, _ in kept)
    match = reports.three_way_match_view(facts["fact_invoice"], facts["fact_purchase_order"], facts["dim_vendor"])
    assert risk["match_exceptions"] == match.where("region = 'y' and match_status = 'Exception - Review'").count()


def test_payment_run_follows_the_reports(spark, data):
    rows, facts = data
    reasons = defaultdict(set)
    for r in reports.duplicate_invoices(facts["fact_invoice"], facts["dim_vendor"]).collect():
        name = {"ONE PAID - hold the second": "PAID_DUPLICATE",
                "NEITHER PAID - block before payment run": "UNPAID_DUPLICATE"}.get(r["recommended_action"])
        for side in ("invoice_1", "invoice_2"):
            reasons[r[side]].add(name)
    match = {r["po_id"]: r for r in reports.three_way_match(
        facts["fact_invoice"], facts["fact_purchase_order"], facts["dim_vendor"]).collect()}
    expected = {}
    for i in rows["fact_invoice"]:
        if i["status"] != "Unpaid":
            continue
        po, held = match.get(i["po_id"]), reasons[i["invoice_id"]]
        if po and po["exception_type"].startswith("Over-billed"):
            held = held | {"OVER_BILLED"}
        if po and po["receipt_status"] == "NO GOODS RECEIPT":
            held = held | {"NO_GOODS_RECEIPT"}
        why = ",".join(n for n in ("PAID_DUPLICATE", "UNPAID_DUPLICATE", "OVER_BILLED", "NO_GOODS_RECEIPT") if n in held)
        expected[i["invoice_id"]] = (why or None, "HOLD" if why else "LATER" if i["due_date"] > D(2025, 6, 1) else "PAY")
    found = reports.payment_run_proposal(facts["fact_invoice"], facts["fact_purchase_order"], D(2025, 6, 1)).collect()
    assert {r["invoice_id"]: (r["hold_reasons"], r["decision"]) for r in found} == expected
    assert {d for _, d in expected.values()} == {"HOLD", "LATER", "PAY"}


def test_balances_are_aged_as_they_stood(spark, data):
    rows, facts = data
    invoices, payments = rows["fact_invoice"], rows["fact_payment"]
    paid = defaultdict(list)
    for p in payments:
        paid[p["invoice_id"]].append(p)
    dates = [i["invoice_date"] for i in invoices] + [p["payment_date"] for p in payments]
    expected, before = [], Decimal(0)
    for m in range(min(dates).year * 12 + min(dates).month - 1, max(dates).year * 12 + max(dates).month):
        year, month = divmod(m, 12)
        end = D(year, month + 1, calendar.monthrange(year, month + 1)[1])
        new = sum((i["amount_usd"] for i in invoices if i["invoice_date"].replace(day=1) == end.replace(day=1)), Decimal(0))
        out = sum((p["amount_paid_usd"] for p in payments if p["payment_date"].replace(day=1) == end.replace(day=1)), Decimal(0))
        ages = [Decimal(0)] * 5
        for i in invoices:
            balance = (i["amount_usd"] if i["invoice_date"] <= end else 0) - sum(
                p["amount_paid_usd"] for p in paid[i["invoice_id"]] if p["payment_date"] <= end)
            late = (end - i["due_date"]).days
            ages[sum(late > limit for limit in (0, 30, 60, 90))] += balance
        expected.append((end, before, new, out, before + new - out, *ages))
        assert sum(ages) == (before := before + new - out)
    found = measures.balance_history(facts["fact_invoice"], facts["fact_payment"])
    assert [tuple(r) for r in found.collect()] == expected
    assert measures.balance_history(facts["fact_invoice"].limit(0), facts["fact_payment"].limit(0)).count() == 0


def test_every_page_equals_its_filtered_measures(spark, data):
    _, facts = data
    args = facts["fact_invoice"], facts["fact_payment"]
    dates, as_of = (D(2025, 2, 10), D(2025, 9, 20)), D(2025, 8, 1)
    pages = defaultdict(dict)
    for r in measures.dashboard_pages(*args, facts["dim_vendor"], dates, as_of).collect():
        pages[r["category"], r["region"]][r["measure"], r["axis"]] = r["value"]
    assert len(pages) == 12
    for (category, region), page in pages.items():
        if (category, region) not in {("a", "x"), ("All", "y"), ("b", "All"), ("All", "All")}:
            continue
        filters = {k: [v] for k, v in (("category", category), ("region", region)) if v != "All"}
        kpis = measures.ap_kpis(*args, as_of, facts["dim_vendor"], filters, dates).first()
        expected = {("Total Outstanding", "Total"): kpis["total_outstanding"], ("Total Overdue", "Total"): kpis["total_overdue"],
                    ("% Overdue", "Total"): kpis["pct_overdue"], ("Avg DPO", "Total"): kpis["avg_dpo"],
                    ("Overdue Invoice Count", "Total"): kpis["overdue_invoice_count"]}
        buckets = measures.outstanding_by_bucket(facts["fact_invoice"], facts["dim_vendor"], as_of, filters, dates)
        for r in buckets.groupBy("aging_bucket").agg(F.sum("outstanding_usd").alias("usd")).collect():
            expected["Total Outstanding", r["aging_bucket"]] = r["usd"]
        for r in measures.monthly_invoiced_vs_paid(*args, facts["dim_vendor"], filters, dates).collect():
            for name in ("invoiced", "paid"):
                if r[f"total_{name}"] is not None:
                    expected[f"Total {name.title()}", f"{r['month']:%b %Y}"] = r[f"total_{name}"]
        assert page == {k: pytest.approx(float(v)) for k, v in expected.items()}


def test_filters_reach_attributes_outside_the_grouping(spark, data):
    rows, facts = data
    found = measures.slice_measures(facts["fact_invoice"], facts["fact_payment"], facts["dim_vendor"], ["category"],
                                    None, filters={"region": ["y"]}, dates=(D(2025, 1, 1), D(2025, 3, 31)))
    expected = Counter("ab"[i["vendor_key"] % 2] for i in rows["fact_invoice"]
                       if i["vendor_key"] % 3 == 1 and D(2025, 1, 1) <= i["invoice_date"] <= D(2025, 3, 31))
    assert {r["category"]: r["invoice_count"] for r in found.collect()} == expected


def test_control_findings_explain_the_whole_gap(spark):
    day = D(2025, 1, 1)

    def invoice(name, status, usd=ONE):
        return {"invoice_id": name, "vendor_id": "V", "status": status, "amount": ONE, "currency": "EUR", "amount_usd": usd}

    def payment(name, amount, currency="EUR", usd=None):
        return {"payment_id": name, "invoice_id": name[:1], "amount_paid": Decimal(amount), "currency": currency,
                "amount_paid_usd": Decimal(usd or amount), "payment_date": day}

    invoices = _fact(spark, "fact_invoice", [
        invoice("a", "Paid"), invoice("b", "Paid"), invoice("c", "Unpaid"), invoice("d", "Unpaid"), invoice("e", "Unknown"),
        invoice("f", "Paid"), invoice("g", "Paid"), invoice("h", "Unpaid"), invoice("i", "Paid"), invoice("j", "Paid")])
    payments = _fact(spark, "fact_payment", [
        payment("a1", "1"), payment("c1", "1"), payment("d1", "0.4"), payment("f1", "0.6"), payment("f2", "0.6"),
        payment("g1", "1", usd="1.01"), payment("i1", "0.5"), payment("i2", "0.5", "USD", "0.6"), payment("j1", "0.5")])
    found = {r["invoice_id"]: (r["finding"], r["difference_usd"])
             for r in payables.control_reconciliation(invoices, payments).collect()}
    assert found == {k: (f, Decimal(d)) for k, f, d in [
        ("b", "NO_PAYMENT", "-1"), ("c", "PAID_BUT_OPEN", "1"), ("d", "PART_PAID", "0.4"), ("e", "UNKNOWN_STATUS", "-1"),
        ("f", "OVERPAID", "0.2"), ("g", "ROUNDING", "0.01"), ("i", "CURRENCY_DIFFERS", "0.1"), ("j", "PART_PAID", "-0.5")]}


def test_cash_follows_each_vendors_usual_delay(spark, data):
    rows, facts = data
    by_id = {i["invoice_id"]: i for i in rows["fact_invoice"]}
    payments = [{**p, "vendor_id": by_id[p["invoice_id"]]["vendor_id"]} for p in rows["fact_payment"]
                if by_id[p["invoice_id"]]["vendor_id"] != "V3"]
    late = defaultdict(list)
    for p in payments:
        days = (p["payment_date"] - by_id[p["invoice_id"]]["due_date"]).days
        late[p["vendor_id"]].append(days)
        late[None].append(days)
    usual = {v: sorted(d)[(len(d) - 1) // 2] for v, d in late.items()}
    expected, as_of = defaultdict(lambda: [0, Decimal(0)]), D(2025, 6, 4)
    for i in rows["fact_invoice"]:
        if i["status"] == "Unpaid":
            day = max(as_of, i["due_date"] + dt.timedelta(usual.get(i["vendor_id"], usual[None])))
            week = expected[day - dt.timedelta(day.weekday())]
            week[0] += 1
            week[1] += i["amount_usd"]
    found = payables.cash_requirements(facts["fact_invoice"], _fact(spark, "fact_payment", payments), as_of)
    assert {r["week_start"]: [r["invoices"], r["amount_usd"]] for r in found.collect()} == expected


def test_paths_follow_dates(spark):
    def d(day):
        return D(2025, 1, day)

    orders = _fact(spark, "fact_purchase_order", [
        {"po_id": "P1", "po_date": d(1), "goods_receipt_date": d(9)}, {"po_id": "P2", "po_date": d(1), "goods_receipt_date": d(1)},
        {"po_id": "P3", "po_date": d(2)}, {"po_id": "P4", "po_date": d(3)}])
    invoices = _fact(spark, "fact_invoice", [
        {"invoice_id": i, "po_id": p, "invoice_date": d(day), "amount_usd": ONE}
        for i, p, day in [("a", "P1", 5), ("b", "P1", 5), ("c", "P2", 1), ("e", "P9", 4), ("f", None, 4), ("g", None, 6)]])
    payments = _fact(spark, "fact_payment", [
        {"payment_id": f"q{n}", "invoice_id": i, "payment_date": d(day)}
        for n, (i, day) in enumerate([("a", 7), ("c", 1), ("e", 8), ("f", 7), ("g", 6)])])
    found = {r["path"]: tuple(r)[1:] for r in payables.purchase_paths(orders, invoices, payments).collect()}
    assert found == {
        "Ordered > Invoiced > Invoiced > Paid > Received": (1, Decimal(2), Decimal(8), 8),
        "Ordered > Received > Invoiced > Paid": (1, Decimal(1), Decimal(0), 0),
        "Ordered": (2, Decimal(0), Decimal(0), 0),
        "Invoiced > Paid": (3, Decimal(3), Decimal("2.3"), 4)}


def test_statements_against_the_ledger(spark):
    lines = [("1", "V", "2026-02-28", "old", "5.00", "EUR"), ("2", "V", "2026-03-31", " i1", "1.00", "eur "),
             ("2", "V", "2026-03-31", " i1", "1.00", "eur "), ("3", "V ", "31-MAR-2026", "I2", " 0.40", "EUR"),
             ("4", "V", "03/31/2026", "i2", "0.60", "EUR"), ("5", "V", "2026-03-31", "I3", "1.50", "EUR"),
             ("6", "V", "2026-03-31", "I4", "1.00", "USD"), ("7", "V", "2026-03-31", "I5", "1.00", "EUR"),
             ("8", "V", "2026-03-31", " ", "-3.00", "EUR"), ("9", "V", "2026-03-31", "CN1", "-1.00", "EUR")]
    statements = spark.createDataFrame(lines, RAW_SCHEMAS["vendor_statements"])
    ledger = _fact(spark, "silver_invoices", [
        {"invoice_id": f"I{n}", "vendor_id": vendor, "status": status, "amount": ONE, "currency": "EUR", "invoice_date": day}
        for n, vendor, status, day in [
            (1, "V", "Unpaid", D(2026, 1, 1)), (2, "V", "Unpaid", D(2026, 1, 1)), (3, "V", "Unpaid", D(2026, 1, 1)),
            (4, "V", "Unpaid", D(2026, 1, 1)), (5, "V", "Paid", D(2026, 1, 1)), (6, "V", "Unpaid", D(2026, 3, 31)),
            (7, "V", "Unpaid", D(2026, 4, 1)), (8, "W", "Unpaid", D(2026, 1, 1))]])
    found = {r["invoice_ref"]: (r["match_result"], r["difference"])
             for r in payables.statement_reconciliation(statements, ledger).collect()}
    assert found == {"I1": ("MATCHED", 0), "I2": ("MATCHED", 0), "I3": ("AMOUNT_DIFFERS", Decimal("0.50")),
                     "I4": ("AMOUNT_DIFFERS", None), "I5": ("NOT_UNPAID", 0), None: ("NO_REFERENCE", None),
                     "CN1": ("NOT_IN_LEDGER", None), "I6": ("NOT_ON_STATEMENT", None)}
    with pytest.raises(Exception, match="unreadable amount"):
        payables.statement_reconciliation(statements.withColumn("amount", F.lit("?")), ledger).collect()
