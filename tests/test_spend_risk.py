"""Accruals through time and the spend and risk page, on rows made up for the tests."""

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerline.operators import payables, spend_risk
from ledgerline.operators.contracts import CONTRACTS

D = dt.date
CENT = Decimal("0.01")


def _fact(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = CONTRACTS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module")
def vendors():
    return [{"vendor_key": k, "vendor_id": f"V{k}", "vendor_name": "Twin" if k < 3 else f"N{k}",
             "category": "ab"[k % 2], "region": "xy"[k % 3 // 2]} for k in range(1, 6)]


def test_accruals_equal_every_order_at_every_month_end(spark, vendors):
    rng = random.Random(5)
    rates = {"USD": Decimal("1"), "EUR": Decimal("1.085")}
    orders = [{"po_id": f"P{n}", "vendor_key": rng.randrange(1, 6), "po_amount": Decimal(rng.randrange(0, 9000)) / 100,
               "currency": rng.choice(list(rates)),
               "goods_receipt_date": rng.choice([None, D(2025, 1, 31), D(2025, 2, 28) + dt.timedelta(rng.randrange(200))])}
              for n in range(60)]
    # Some invoices come before the goods, some are credit notes, some name no order.
    invoices = [{"invoice_id": f"I{n}", "po_id": rng.choice([None, *[f"P{k}" for k in range(65)]]),
                 "amount": Decimal(rng.randrange(-2000, 5000)) / 100,
                 "invoice_date": D(2025, 1, 1) + dt.timedelta(rng.randrange(400))} for n in range(200)]
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    category = {v["vendor_key"]: v["category"] for v in vendors}
    for month in range(14):
        year, m = 2025 + month // 12, month % 12 + 1
        end = D(year, m, calendar.monthrange(year, m)[1])
        if end > D(2026, 1, 30):
            break
        for o in orders:
            billed = sum(i["amount"] for i in invoices if i["po_id"] == o["po_id"] and i["invoice_date"] <= end)
            if o["goods_receipt_date"] and o["goods_receipt_date"] <= end and o["po_amount"] > billed:
                usd = ((o["po_amount"] - billed) * rates[o["currency"]]).quantize(CENT, ROUND_HALF_UP)
                row = expected[end, category[o["vendor_key"]]]
                row[0] += 1
                row[1] += usd
                row[2] += usd if (end - o["goods_receipt_date"]).days > 90 else 0
    got = payables.received_not_invoiced(
        _fact(spark, "fact_purchase_order", orders), _fact(spark, "fact_invoice", invoices),
        _fact(spark, "dim_vendor", vendors), spark.createDataFrame(list(rates.items()), "currency_code string, rate_to_usd decimal(12,6)"),
        as_of="2026-01-30").collect()
    assert len(got) == len(expected) > 20
    assert {(r[0], r[1]): list(r[2:]) for r in got} == dict(expected)


def test_page_leads_to_its_rows(spark, vendors):
    day = D(2025, 5, 1)
    invoices = [{"invoice_id": f"I{n}", "vendor_id": f"V{key}", "vendor_key": key, "po_id": po, "amount": Decimal(amount),
                 "amount_usd": Decimal(amount), "invoice_date": day, "status": "Unpaid"}
                for n, (key, po, amount) in enumerate([(1, "P1", 60), (1, "P1", 60), (2, "P2", 100), (3, None, 120), (4, None, 20)])]
    orders = [{"po_id": "P1", "vendor_key": 1, "po_amount": Decimal(60), "po_date": day},
              {"po_id": "P2", "vendor_key": 2, "po_amount": Decimal(100), "po_date": day},
              {"po_id": "P3", "vendor_key": 5, "po_amount": Decimal(9), "po_date": day}]
    facts = [_fact(spark, n, r) for n, r in (("fact_invoice", invoices), ("fact_purchase_order", orders), ("dim_vendor", vendors))]
    page = {tuple(r[:5]): r["value"] for r in spend_risk.spend_risk_pages(*facts).collect()}
    whole = {k[2:]: v for k, v in page.items() if k[:2] == ("All", "All")}
    assert whole == {
        ("Duplicate Invoice Pairs", "Total", "All"): 1, ("Duplicate Exposure", "Total", "All"): 60,
        ("Match Exceptions", "Total", "All"): 1, ("Total Invoiced", "Vendor", "Twin"): 220,
        ("Total Invoiced", "Vendor", "N3"): 120, ("Total Invoiced", "Vendor", "N4"): 20,
        ("Cumulative Spend %", "Vendor", "Twin"): 220 / 360, ("Cumulative Spend %", "Vendor", "N3"): 340 / 360,
        ("Cumulative Spend %", "Vendor", "N4"): 1, ("Total Invoiced", "Category", "a"): 120,
        ("Total Invoiced", "Category", "b"): 240}
    assert page["a", "All", "Duplicate Exposure", "Total", "All"] is None
    only = {"category": ["b"]}
    assert {k[2:]: v for k, v in page.items() if k[:2] == ("b", "All")} == {
        tuple(r[2:5]): r["value"] for r in spend_risk.spend_risk_pages(*facts, only).where("category = 'All' and region = 'All'").collect()}
    assert [(r["invoice_1"], r["invoice_2"]) for r in spend_risk.pairs_behind(facts[0], facts[2], only).collect()] == [("I0", "I1")]
    assert {r["po_id"] for r in spend_risk.variances_behind(*facts).collect()} == {"P1", "P2"}
    assert {r["invoice_id"] for r in spend_risk.exception_invoices(*facts, only).collect()} == {"I0", "I1"}
    assert spend_risk.exception_invoices(*facts, {"category": ["a"]}).isEmpty()
