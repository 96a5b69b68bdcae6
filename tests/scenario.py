"""A small two-month feed written as tables, shaped like the real feeds.

The rows are made up for the tests: a customer who moves and is upgraded, one without
a city who leaves, one resent unchanged, and a rejected row of each entity's feed.
"""

import datetime as dt

MOVED = "2025-04-10 09:30:00"
LEFT = "2025-04-15 00:00:00"

CUSTOMERS = [
    ("b1", "K10", "Noor Haddad", " Noor@shop.test", "lisbon", "basic", "0", "2025-03-04 08:00:00"),
    ("b1", "K11", "Emeka Obi", "emeka@shop.test", None, "platinum", "false", "2025-03-02 17:45:10"),
    ("b1", "K12", "Lotte Maes", "lotte@shop.test", "ghent", "silver", "false", "2025-03-09 11:00:00"),
    ("b1", "K13", "Ines Prado", "ines@shop.test", "porto alegre", "gold", "FALSE", "2025-03-21 06:15:00"),
    ("b2", "K10", "Noor Haddad", "noor@shop.test", "porto", "gold", "0", MOVED),
    ("b2", "K11", "Emeka Obi", "emeka@shop.test", None, "platinum", "1", LEFT),
    ("b2", "K13", "Ines Prado", "ines@shop.test", "porto alegre", "gold", "FALSE", "2025-03-21 06:15:00"),
]
ORDERS = [
    ("b1", "R100", "K10", "T7", "3", "12.5", "2025-03-05 10:00:00", "2025-03-05 10:00:00"),
    ("b1", "R101", "K11", "T8", "1", "20", "2025-03-20 21:10:00", "2025-03-20 21:10:00"),
    ("b1", "R102", "K13", "T7", "0", "12.5", "2025-03-22 09:00:00", "2025-03-22 09:00:00"),
    ("b2", "R103", "K10", "T8", "2", "7.25", MOVED, MOVED),
]
#: Orders that find no product or no live customer version.
UNMATCHED = [
    ("b2", "R104", "K10", "T99", "4", "1.10", "2025-04-20 12:00:00", "2025-04-20 12:00:00"),
    ("b2", "R105", "K11", "T7", "1", "12.5", LEFT, LEFT),
]
PRODUCTS = [
    (batch, product, name, "Garden", "2025-02-11 00:00:00") for batch in ("b1", "b2") for product, name in (("T7", "Trowel"), ("T8", "Hose"))
]
BATCHES = [
    ("b1", 1, dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1, 3)),
    ("b2", 2, dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 1, 3)),
]

SCHEMAS = {
    "customer_feed": "batch_id string, customer_id string, name string, email string, city string, tier string, is_deleted string, updated_at string",
    "order_feed": "batch_id string, order_id string, customer_id string, product_id string, quantity string, unit_price string, ordered_at string, updated_at string",
    "product_feed": "batch_id string, product_id string, product_name string, category string, updated_at string",
    "feed_batches": "batch_id string, seq int, window_start timestamp, window_end timestamp, extracted_at timestamp",
}


def write_tables(spark, folder, customers=CUSTOMERS, orders=ORDERS, products=PRODUCTS, batches=BATCHES):
    for (name, schema), rows in zip(SCHEMAS.items(), (customers, orders, products, batches)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
