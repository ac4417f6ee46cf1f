"""Cleaning order semantics on small made-up landing lines."""

from tidyhouse.plans import cleaning as C
from tidyhouse.sources.schemas import LANDING_SCHEMAS

TS = "2026-07-01T10:00:00+00:00"


def landing(spark, feed, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMAS[feed])


def test_customers_validate_before_keeping_the_last_line(spark):
    raw = landing(spark, "customers", [
        (1, 1, "5", TS, "de", "A@X.COM", "True"),
        (1, 2, "5", "not_a_timestamp", "fr", None, "False"),   # later but invalid
        (1, 3, "6", TS, "pl", None, "1"),
        (2, 1, "6", "2026-07-02", " nl ", "b@x", "0"),          # later valid line wins
        (2, 1, "6", "2026-07-02", " nl ", "b@x", "0"),          # retry copy of the same line
        (2, 2, "abc", TS, None, None, None),
    ])
    clean = {r["customer_id"]: r for r in C.clean_customers(raw).collect()}
    assert clean[5]["country"] == "DE" and clean[5]["email"] == "a@x.com"
    assert clean[6]["country"] == "NL" and clean[6]["is_active"] is False
    rejects = sorted((r["customer_id"] or 0, r["reject_reason"]) for r in C.customer_rejects(raw).collect())
    assert rejects == [(0, "invalid_customer_id"), (5, "invalid_signup_ts")]


def test_orders_keep_newest_version_then_validate(spark):
    customers = landing(spark, "customers", [(1, 1, "10", TS, "DE", "a@x", "True")])
    raw = landing(spark, "orders", [
        (5, 1, "100", "10", TS, "2026-07-01T10:00:00Z", "paid", "10.00", "0", "EUR"),
        (5, 2, "100", "10", TS, "2026-07-02T10:00:00Z", "PAYED", "10.00", "0", "EUR"),  # newest, invalid: no fallback
        (5, 3, "101", "10", TS, "2026-07-01T10:00:00Z", "paid", "1.50", "0", "pln"),
        (5, 4, "101", "10", TS, "2026-07-01T10:00:00Z", "shipped", "1.50", "0", "PLN"),  # tie: later line wins
        (5, 5, None, "10", TS, TS, "paid", "1", "0", "EUR"),
        (5, 6, "x", "10", TS, TS, "paid", "1", "0", "EUR"),                              # null ids collapse to one
        (5, 7, "102", "99", TS, TS, "unknown", "1", "0", "EUR"),                          # orphan comes first
        (5, 8, "103", "10", TS, None, "paid", "1", "0", "EUR"),
        (6, 1, "103", "10", TS, "2026-06-01T00:00:00Z", "paid", "1", "2", "EUR"),        # dated beats null
    ])
    clean = {r["order_id"]: r for r in C.clean_orders(raw, customers).collect()}
    assert set(clean) == {101}
    assert clean[101]["status"] == "shipped" and str(clean[101]["amount_eur"]) == "0.34"
    rejects = sorted((r["order_id"] or 0, r["reject_reason"]) for r in C.order_rejects(raw, customers).collect())
    assert rejects == [(0, "invalid_order_id"), (100, "invalid_status"), (102, "orphan_customer_id"),
                       (103, "invalid_discount")]


def test_events_drop_exact_copies_first_then_keep_last(spark):
    raw = landing(spark, "events", [
        (1, 1, "e1", "7", TS, "view_product", None, "web"),    # A
        (1, 2, "e1", "7", TS, "view_product", None, "ios"),    # B
        (1, 3, "e1", "7", TS, "view_product", None, "web"),    # A again: dropped, so B wins
        (1, 4, "  ", "7", TS, "view_product", None, "web"),
        (1, 5, "  ", "7", TS, "view_product", None, "web"),    # exact copy of a blank id: one reject
        (1, 6, "e2", "7", TS, "purchase", " ", "web"),         # whitespace order id is given but junk
        (1, 7, "E1", "7", TS, "purchase", "12.0", "web"),      # ids are case sensitive
    ])
    clean = {r["event_id"]: r for r in C.clean_events(raw).collect()}
    assert clean["e1"]["source"] == "ios"
    assert clean["E1"]["order_id"] == 12
    rejects = sorted(r["reject_reason"] for r in C.event_rejects(raw).collect())
    assert rejects == ["invalid_event_id", "invalid_order_id"]
