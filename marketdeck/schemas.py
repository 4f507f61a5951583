"""Declared schemas of the raw marketplace tables.

Each table has a fixed column order, a Spark type per column, the columns
that must be filled, the declared maximum string lengths (in code points),
and the default for a flag column that an incoming file may omit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None
    optional: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, D, I, B, TS = T.StringType(), T.DateType(), T.IntegerType(), T.ByteType(), T.TimestampType()
PRICE = T.DecimalType(10, 2)
GMV = T.DecimalType(12, 2)
RATING = T.DecimalType(3, 1)

SELLERS = TableSpec(
    name="sellers",
    schema=_struct(
        ("seller_id", S), ("seller_name", S), ("country", S), ("category", S),
        ("joined_date", D), ("is_premium", B), ("avg_rating", RATING), ("total_products", I),
    ),
    key="seller_id",
    lengths={"seller_id": 10, "seller_name": 50, "country": 2, "category": 30},
    defaults={"is_premium": 0},
)

LISTINGS = TableSpec(
    name="product_listings",
    schema=_struct(
        ("listing_id", S), ("seller_id", S), ("category", S), ("product_name", S),
        ("price_eur", PRICE), ("stock_qty", I), ("is_active", B), ("listed_date", D),
    ),
    key="listing_id",
    lengths={"listing_id": 10, "seller_id": 10, "category": 30, "product_name": 50},
    defaults={"is_active": 1},
)

SESSIONS = TableSpec(
    name="app_sessions",
    schema=_struct(
        ("session_id", S), ("user_id", S), ("listing_id", S), ("seller_id", S),
        ("session_date", D), ("device", S), ("country", S), ("page_views", I),
        ("session_dur_sec", I), ("bounced", B), ("ingested_at", TS),
    ),
    key="session_id",
    optional=("listing_id", "seller_id"),
    lengths={"session_id": 10, "user_id": 10, "listing_id": 10, "seller_id": 10,
             "device": 10, "country": 2},
    defaults={"bounced": 0},
)

PURCHASES = TableSpec(
    name="purchases",
    schema=_struct(
        ("transaction_id", S), ("session_id", S), ("seller_id", S), ("listing_id", S),
        ("user_id", S), ("txn_date", D), ("country", S), ("device", S), ("quantity", I),
        ("unit_price_eur", PRICE), ("gmv_eur", GMV), ("is_returned", B), ("category", S),
        ("ingested_at", TS),
    ),
    key="transaction_id",
    optional=("session_id",),
    lengths={"transaction_id": 10, "session_id": 10, "seller_id": 10, "listing_id": 10,
             "user_id": 10, "country": 2, "device": 10, "category": 30},
    defaults={"is_returned": 0},
)

LISTING_UPDATES = TableSpec(
    name="listing_updates",
    schema=_struct(
        ("update_id", T.LongType()), ("listing_id", S), ("updated_at", TS), ("ingested_at", TS),
        ("price_eur", PRICE), ("stock_qty", I), ("is_active", B),
    ),
    key="update_id",
    optional=("price_eur", "stock_qty", "is_active"),
    lengths={"listing_id": 10},
)

SELLER_RATINGS = TableSpec(
    name="seller_ratings",
    schema=_struct(("rating_id", T.LongType()), ("transaction_id", S), ("seller_id", S), ("stars", B), ("rated_at", TS)),
    key="rating_id",
)

SAVED_LISTINGS = TableSpec(
    name="saved_listings",
    schema=_struct(("save_id", T.LongType()), ("user_id", S), ("listing_id", S), ("saved_at", TS)),
    key="save_id",
)

RAW_TABLES = {t.name: t for t in (SELLERS, LISTINGS, SESSIONS, PURCHASES, LISTING_UPDATES, SELLER_RATINGS, SAVED_LISTINGS)}

# The four tables the loading job validates and stores, in load order.
LOADED_TABLE_NAMES = ("sellers", "product_listings", "app_sessions", "purchases")
