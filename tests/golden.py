"""Small hand-built shop tables with known answers, made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ovenbook import schemas

TS = dt.datetime(1995, 1, 1)


def products(spark):
    rows = [
        (1, "Baguette", "Bakery", None, D("2.50"), D("10"), "unit", TS, "Available"),
        (2, "Fudge", "Sweet", D("20.00"), None, D("5"), "kg", TS, "Available"),
        (3, "Baklava", "Sweet", D("30.00"), D("12.00"), D("2"), "unit", TS, "Available"),
        (4, "Candles", "General", None, D("1.10"), D("0"), "unit", TS, "Unavailable"),
        (5, "Stollen", "Seasonal", None, D("9.00"), D("3"), "unit", TS, "Available"),
        (6, "Baguette", "Bakery", None, D("3.00"), D("8"), "unit", TS, "Available"),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def categories(spark):
    day = dt.date(1995, 1, 1)
    rows = [(1, "Bakery", day), (2, "Sweet", day), (3, "General", day), (4, "Drinks", day), (5, "Sweet", day)]
    return spark.createDataFrame(rows, schemas.CATEGORIES)


def users(spark):
    day = dt.date(1995, 1, 1)
    # Credentials are placeholder strings made up for the test.
    rows = [(1, "alice", "h1", "Admin", "Active", day), (2, "Alan", "h2", "Cashier", "Approval", day),
            (3, "bob", "h3", "Manager", "Inactive", day)]
    return spark.createDataFrame(rows, schemas.USERS)


def pos_orders(spark):
    t = dt.datetime
    rows = [
        (101, t(2024, 1, 3, 9), 2, D("12.65"), "Cash"),
        (102, t(2024, 1, 3, 23, 59, 59), 2, D("9.78"), "Cash"),
        (103, t(2023, 12, 31, 10), 1, D("10.35"), "Cash"),
        (104, t(2024, 1, 7), 2, D("4.60"), "Cash"),
        (105, t(2023, 1, 15, 12), 1, D("12.65"), "Cash"),
        (106, t(2024, 2, 1), 2, D("13.80"), "Cash"),
    ]
    return spark.createDataFrame(rows, schemas.POS_ORDERS)


def order_details(spark):
    rows = [
        (101, 1, D("2"), D("2.50")), (101, 3, D("0.5"), D("12.00")),
        (102, 6, D("2"), D("3.00")), (102, 1, D("1"), D("2.50")),
        (103, 5, D("1"), D("9.00")),
        (104, 2, D("3"), D("0.00")), (104, 99, D("1"), D("4.00")),
        (105, 4, D("10"), D("1.10")),
        (106, 3, D("1"), D("12.00")),
        (106, 3, D("1"), D("12.00")),  # a re-sent copy, counted once
    ]
    return spark.createDataFrame(rows, schemas.ORDER_DETAILS)


def cart_events(spark):
    base = dt.datetime(2024, 1, 3, 10)
    clicks = [
        (1, "add", 1, D("2")), (2, "add", 3, D("0.126")), (3, "add", 1, D("1")), (4, "add", 5, D("1")),
        (5, "remove", 5, None), (6, "add", 2, D("1.5")), (7, "add", 4, D("1")), (8, "add", 1, D("0.5")),
        (9, "add", 3, D("2.124")), (10, "checkout", None, None), (11, "checkout", None, None),
        (12, "add", 6, D("1")), (13, "clear", None, None), (14, "add", 6, D("2")),
        (15, " ADD ", 6, D("1")), (16, "void", None, None),
    ]
    rows = [(7, seq, base + dt.timedelta(minutes=seq), 2, action, pid, q) for seq, action, pid, q in clicks]
    rows.append(rows[2])  # a replayed copy of seq 3
    return spark.createDataFrame(rows, schemas.CART_EVENTS)


def product_changes(spark):
    rows = [
        (1, None, "", "Sweet", None, None, None),
        (2, None, "Tart", "Select Category", None, "1", "1"),
        (3, None, "Tart", "Sweet", None, None, "1"),
        (4, None, "Tart", "Sweet", "8", None, None),
        (5, None, "Tart", "Sweet", "8", None, "-1"),
        (6, None, "Tart", "Sweet", "100000", None, "1"),
        (7, None, "fudge", "Sweet", "8", None, "1"),
        (8, None, " Tart ", "Sweet", "8", None, "0"),
        (9, None, "TART", "Sweet", "8", "2", "1"),
        (10, 3, "Fudge", "Sweet", "", "0", "4"),
        (11, 42, "Ghost", "Sweet", "1", None, "1"),
        (12, None, "Scone", "Bakery", "$4.00", None, "1"),
        (13, None, "Scone", "Bakery", None, "1.999", "1"),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCT_CHANGES)


def user_changes(spark):
    # Credentials are placeholder strings made up for the test.
    rows = [
        (1, 2, "Alan", "h9", "Cashier", "Active"),
        (2, 2, "Alan B", "", "Cashier", ""),
        (3, None, "carol", "h4", "Cashier", None),
        (4, None, "dave", "", "Cashier", "Active"),
        (5, None, "", "h5", "Admin", "Active"),
        (6, 1, "alice", "", "cashier", "Active"),
        (7, 3, "bob", "", "Manager", "Disabled"),
        (8, None, "   ", "h6", "Manager", "Approval"),
    ]
    return spark.createDataFrame(rows, schemas.USER_CHANGES)
