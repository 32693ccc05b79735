"""Marketplace test dataset, small enough to verify by hand. Nearly every row covers an edge case.

All data is synthetic, including the review comments and the deliberately malformed CSV records.
"""

BOUGHT = "2018-01-01 10:00"
APPROVED = "2018-01-01 12:30"
SHIPPED = "2018-01-03 08:00"
PROMISED = "2018-01-10"
COMMENT = 'said "ok", then\r\nleft \\ ação 📦\n'

CUSTOMERS = [
    ("c1", "ann", "01001", "north", "AA"),
    ("c2", "ann", "1001", "north", "aa"),
    ("c3", "bo", "02002", "south", "BB"),
    ("c4", "bo", "03003", None, None),
    ("c5", "cy", "04004", "edge", "AA"),
    ("c6", "", None, None, "AA"),
]

SELLERS = [
    ("s1", "01001", "north", "AA"),
    ("s2", "02002", "south", "BB"),
    ("s3", "05005", None, None),
    ("idle", None, None, "CC"),
]

CATEGORY_TRANSLATION = [("livros", "books"), ("revistas", "books"), ("sem_nome", None)]

PRODUCTS = [
    ("p1", "livros", 10, 100, 1, 500, 20, 5, 15),
    ("p2", "revistas", 12, 80, 2, 2_000_000_000, 30, 1, 20),
    ("p3", "Livros"),
    ("p4", "sem_nome", None, None, None, 0, 10, 10, 10),
    ("p5", None),
]

ORDERS = [
    ("o1", "c1", "delivered", BOUGHT, APPROVED, SHIPPED, "2018-01-08 12:00", PROMISED),
    ("o2", "c2", "delivered", BOUGHT, APPROVED, None, "2018-01-09 23:00", PROMISED),
    ("o3", "c3", "delivered", BOUGHT, BOUGHT, SHIPPED, "2018-01-10 00:00", PROMISED),
    ("o4", "c5", "delivered", BOUGHT, SHIPPED, APPROVED, "2018-01-10 09:00", PROMISED),
    ("o5", "c4", "delivered", BOUGHT, APPROVED, SHIPPED, "2018-01-15 06:00", PROMISED),
    ("o6", "c6", "delivered", BOUGHT, APPROVED, SHIPPED, None, PROMISED),
    ("o7", "c1", "canceled", "2018-01-09 23:00", None, None, "2018-01-12", PROMISED),
    ("o8", "c3", None, "2018-03-31 23:59:59.999999"),
    ("o9", "c3", "Delivered", "2018-04-01", None, None, "2018-05-01", "2018-04-20"),
    (
        "oa",
        "nobody",
        "delivered",
        BOUGHT,
        APPROVED,
        SHIPPED,
        "2018-01-10 00:00:00.000001",
        PROMISED,
    ),
    ("ob", "c5", "delivered", None, None, None, "2018-02-08 10:00", None),
    (
        "oc",
        "c5",
        "delivered",
        "2018-04-02",
        None,
        None,
        "2018-03-30",
        "2018-04-01 12:00",
    ),
    ("od", "c1", "approved", "2018-04-03", None, None, None, "2018-04-05"),
]

ITEMS = [
    ("o1", 2, "p3", "s3", "2018-01-02", 10, 1),
    ("o1", 3, "p3", "s2", "2018-01-05", 20, None),
    ("o1", 4, "p5", "s1", None, 30, 3),
    ("o2", 1, "p1", "s1", "2018-01-02", None, None),
    ("o3", 1, None, "s1", "2018-01-02", 5, 0.5),
    ("o4", -2, "p2", "s2", "2018-01-05", 99999999.99, 7),
    ("o4", 5000, "p2", "s2", "2018-01-01", 99999999.99, 7),
    ("o4", 3, "p1", "s1", "2018-01-05", 1, 7),
    ("o5", 1, "p4", "s1", "2018-01-02", 40, 4),
    ("o5", 2, "gone", None, "2018-01-02", 40, 4),
    ("o6", 1, "p1", "s2", "2018-01-04", 15, 2),
    ("o7", 1, "p1", "s1", "2018-01-04", 15, 2),
    ("oa", 1, "p1", "s1", "2018-01-04", 15, 2),
    ("ob", 1, "p1", "s1", None, 15, 2),
    ("oc", 1, "p1", "stranger", None, 15, 2),
    ("oc", 2, "p1", "s1", None, 15, 2),
    ("od", 1, "p1", "s3", None, 15, 2),
    ("lost", 1, "p1", "s1", None, 15, 2),
]

PAYMENTS = [
    ("o1", 1, "card", 1, 60),
    ("o1", 2, "voucher", 1, 4),
    ("o2", 1, "card", 1, None),
    ("o3", 1, "card", 2, 5.51),
    ("o5", 1, "card", 1, 87.99),
    ("o8", 1, "card", 1, 9),
    ("lost", 1, "card", 1, 9),
]

REVIEWS = [
    ("r1", "o1", 5, "", COMMENT, "2018-01-11", "2018-01-11 10:00"),
    ("r1", "o1", 5, "", COMMENT, "2018-01-11", "2018-01-11 10:00"),
    ("r2", "o1", 1, None, None, "2018-01-12", None),
    ("r1", "o2", 3, None, None, "2018-01-13", None),
    ("r3", "o3", 4, "\U0001f4e6", None, "2018-01-11", None),
    ("r3", "o3", 4, "\uff5e", None, "2018-01-11", None),
    ("r3", "o3", 1, None, None, None, "2018-01-01"),
    ("r4", "o4", 2, None, None, "2018-01-11", None),
    ("r5", "o5", None, None, None, "2018-01-16", None),
    ("r7", "o5", 7, None, None, "2018-01-17", None),
    ("r6", "o7", 1, None, None, "2018-01-13", None),
    ("r2", "new", 4, None, None, "2018-01-14", None),
    ("r8", "new", 2, None, None, "2018-05-20", None),
    ("r8", "oa", 5, None, None, "2018-05-21", None),
]

GEOLOCATION = [
    ("01001", -23.5, -46.6, "north", "AA"),
    ("01001", -23.5, -46.6, "north", "AA"),
    ("01001", -23.500001, None),
    ("02002", -22.9, -43.2),
    ("03003", -10, -50),
    ("03003", -10, -50),
    ("03003", 50, 10),
    ("04004", 5.9, -32.1),
    ("04004", 6.1, -31.9),
    ("04004", 6, -32),
    ("05005", None, None),
    (None, -20, -40),
    (None,),
]

_RECORDS = [
    ("customers", "c7,dee,01001,north,AA"),
    ("customers", "c7,dee,01001,north,AA"),
    ("customers", "c8,,01001,north,AA"),
    ("customers", "c9,eve,010011,north,AAA"),
    ("Customers", "ca,eve,01001,north,AA"),
    ("sellers", None),
    ("sellers", ""),
    ("sellers", 's4,01001,"cut off'),
    ("sellers", 's4,01001,a"b,AA'),
    ("category_translation", "jogos,games"),
    ("products", "p6,jogos,1,2,3,4,5,6,7"),
    ("products", 'p7,nada, +01 ,"",3,4,5,6,7'),
    ("products", "p7,nada,1,2,3,4,5,6,7"),
    ("products", "p8,livros,2147483648,2.5,3,4,5,6,7"),
    ("shop_orders", "n1,c7,created,2018-05-01,,,,2018-05-20 23:59:59"),
    ("shop_orders", "n2,c8,created,,,,,"),
    (
        "shop_orders",
        "n3,c1,created,2018-02-30,2018-05-01 24:00:00,0000-01-01,2018-05-01T10:00:00,",
    ),
    ("shop_orders", "n4,who,created,,,,,"),
    ("shop_orders", "n4,c1,created,,,,,"),
    ("order_items", "n1,+01,p7,s1,2018-05-02,1.005,-0.005"),
    ("order_items", "n1,1,p6,s1,2018-05-02,2,2"),
    ("order_items", "n2,1,p1,s1,,2,2"),
    ("order_items", 'n4,1,,,,99999999.995,"12,50"'),
    ("order_items", "n4,2,p1,s4,,1,1"),
    ("order_items", "o1,2,p3,s3,2018-01-02 00:00:00,10.00,1"),
    ("order_items", "o1,3,,s2,2018-01-05,20,"),
    ("order_payments", "n1,1,card,1,5,extra"),
    ("order_payments", "n1, ,card,1,5"),
    ("order_reviews", 'r9,n1,4,,"two\r\nlines, ""quoted"" \\",2018-05-22,'),
    ("order_reviews", "r9,n1,3,,,2018-05-21,"),
    ("order_reviews", "r4,o4,2,,,2018-01-11,"),
    ("order_reviews", "r6,o6,5,,,2018-01-12,"),
    ("order_reviews", "ra,later,5,,,,"),
    ("order_reviews", ",n1,5,NULL, ,,"),
    ("geolocation", ",,,,"),
    ("geolocation", ",,,,"),
    ("geolocation", "01001,-23.4106096685,1e1,north,AA"),
]
LANDING_RECORDS = [
    (record_id, table, f"{table}.csv", text)
    for record_id, (table, text) in enumerate(_RECORDS)
]

_CHANGES = [
    (
        3,
        "2018-05-03",
        (
            "new",
            "c1",
            "delivered",
            "2018-04-28",
            None,
            None,
            "2018-05-03",
            "2018-05-02",
        ),
    ),
    (
        1,
        "2018-05-01",
        ("new", "c1", "created", "2018-04-28", None, None, None, "2018-05-02"),
    ),
    (
        1,
        "2018-05-01",
        ("new", "c1", "created", "2018-04-28", None, None, None, "2018-05-02"),
    ),
    (2, "2018-05-09", ORDERS[3]),
    (4, "2018-05-04", ("o4", "c5", "shipped", BOUGHT, None, None, None, PROMISED)),
    (5, "2018-05-04", ORDERS[0]),
    (
        6,
        "2018-05-04",
        ("o9", "c3", "delivered", "2018-02-01", None, None, "2018-05-01", "2018-04-20"),
    ),
    (
        7,
        "2018-05-05",
        ("od", "c1", "approved", "2018-04-03", None, None, None, "2018-05-09"),
    ),
    (8, "2018-05-05", ("o8", "c3", "created")),
]
ORDER_UPDATES = [
    (update_id, changed_at, "2018-05-10", *order)
    for update_id, changed_at, order in _CHANGES
]

TABLES = {
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "geolocation": GEOLOCATION,
    "landing_records": LANDING_RECORDS,
    "order_updates": ORDER_UPDATES,
}
