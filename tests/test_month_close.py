"""The monthly close and the payout ledger over several runs, on made-up purchases."""

import datetime as dt
from decimal import Decimal

from marketdeck.plans.month_close import close_months
from marketdeck.plans.payouts import pay_sellers
from marketdeck.schemas import PURCHASES


def purchase(key, day, gmv, arrived, returned=0):
    return (key, None, "S1", "L1", "U1", dt.date.fromisoformat(day), "DE", "iOS", 1, Decimal(gmv), Decimal(gmv), returned, "Beauty",
            dt.datetime.fromisoformat(arrived))


def test_closed_months_stay_as_they_were(spark, scratch):
    first = [purchase("T1", "2024-01-05", "10.00", "2024-01-06"), purchase("T1", "2024-01-05", "10.00", "2024-02-03", 1),
             purchase("T2", "2024-01-31", "5.00", "2024-02-01T00:00:00"), purchase("T3", "2024-02-02", "7.00", "2024-02-02")]
    later = [purchase("T4", "2024-01-09", "1.00", "2024-01-10"),       # dated back to before the close
             purchase("T5", "2024-02-10", "2.00", "2024-02-11"), purchase("T3", "2024-02-02", "7.00", "2024-03-09", 1)]

    def run(rows, today):
        table = spark.createDataFrame(rows + rows[:1], PURCHASES.schema)
        found = close_months(table, f"{scratch}/closed_months", dt.date.fromisoformat(today)).collect()
        return {r.month: tuple(map(str, r[1:])) for r in found}

    assert run(first, "2024-02-15") == {"2024-01": ("1", "0", "10.00", "2", "1", "15.00", "5.00"),
                                        "2024-02": ("0", "0", "0.00", "1", "0", "7.00", "7.00")}
    again = {"2024-01": ("1", "0", "10.00", "3", "1", "16.00", "6.00"), "2024-02": ("2", "0", "9.00", "2", "1", "9.00", "0.00")}
    assert run(first + later, "2024-03-20") == again
    assert run(first + later, "2024-03-20") == again


def test_nothing_to_close(spark, scratch):
    assert close_months(spark.createDataFrame([], PURCHASES.schema), f"{scratch}/no_months").count() == 0


def test_paid_months_stay_as_they_were(spark, scratch):
    first = [purchase("T1", "2024-01-05", "10.00", "2024-01-06"), purchase("T2", "2024-01-31", "5.00", "2024-01-31T23:59:59"),
             purchase("T2", "2024-01-31", "4.00", "2024-02-01"), purchase("T3", "2024-03-01", "1.00", "2024-03-01")]
    later = [purchase("T1", "2024-01-05", "10.00", "2024-04-02", 1),
             purchase("T4", "2024-01-09", "8.00", "2024-01-10")]    # appears after January was paid

    def run(rows, today):
        table = spark.createDataFrame(rows + rows[:1], PURCHASES.schema)
        found = pay_sellers(table, f"{scratch}/ledger", dt.date.fromisoformat(today)).collect()
        return {r.month: tuple(map(str, r[2:])) for r in found}

    paid = {"2024-01": ("2", "15.00", "0", "0.00", "15.00", "15.00"), "2024-02": ("0", "0.00", "1", "-1.00", "-1.00", "14.00")}
    assert run(first, "2024-03-15") == paid
    paid |= {"2024-03": ("1", "1.00", "0", "0.00", "1.00", "15.00"), "2024-04": ("0", "0.00", "1", "-10.00", "-10.00", "5.00")}
    assert run(first + later, "2024-05-01") == paid
    assert run(first + later, "2024-05-20") == paid
