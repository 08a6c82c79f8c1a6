"""Small synthetic source tables covering the edge cases their schemas allow.

They include nulls in every nullable column, duplicate rows, orphaned foreign keys, near-duplicate strings, skewed
keys (one product, customer and web user each have a third of the rows), and campaigns at and beyond the boundaries
of the history date range.
"""

import random
from datetime import datetime, timedelta

from shelflift.functions.vocabulary import ACTIVITIES, AD_CHANNELS
from shelflift.sources.schemas import SOURCE_TABLES
from tests.support.tables import ad, day, entry, planned, product, make_sale

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'a "b", c',
    "two\nlines",
    "back\\slash\\",
    "cr\r\nlf",
    "007",
    "Crème 🛒",
    "#",
]

# Campaign ID -> (start day, end day, product IDs). 1 spans the start of the history range, 2 ends before it,
# 4, 5 and 6 overlap, 7 lasts one day, 8 has only an unknown product, 9 spans the end of the range and 10 is after it.
CAMPAIGNS = {
    1: (-428, -421, [1, 2, 3]),
    2: (-436, -427, [2, 4]),
    3: (1, 8, [1, 2, 5, 99]),
    4: (9, 21, [1, 3, 5, 6]),
    5: (14, 28, [1, 2, 3, 7, 13]),
    6: (19, 20, [1, 7, 8, -1]),
    7: (33, 33, [14]),
    8: (42, 44, [99]),
    9: (52, 59, [1, 9, 10]),
    10: (61, 63, [1, 2]),
}

_PRODUCT_IDS = [-1, *range(1, 15)]
_AGENCIES = ["north", "North", "south ", "south"]
_STATUSES = ["Complete", "Complete", "Complete", "complete", "Packing"]
_TRAFFIC_SOURCES = ["Search", "search", "Newsletter", ""]
_WEB_START = datetime(2024, 12, 28)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = (
        _generate_dimensions(rng)
        | _generate_retail_facts(rng)
        | _generate_web_tables(rng)
    )
    for name, rows in tables.items():
        nullable_columns = [
            field.name for field in SOURCE_TABLES[name].schema if field.nullable
        ]
        for row in rows[2:]:
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.07}
            )
    for name in (
        "dim_city",
        "dwd_sale",
        "budget_log",
        "dwd_ads",
        "web_events",
        "web_order_items",
    ):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 8 + 1)
    tables["dim_product"][-1].update(brand=None, category=None)
    tables["dim_product"][-2].update(retail_price=None)
    return tables | _generate_stock_tables(rng, tables["dwd_sale"])


def _choose_skewed_key(rng: random.Random, other_keys: list[int]) -> int:
    return 1 if rng.random() < 1 / 3 else rng.choice(other_keys)


def _generate_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    products = [
        product(
            product_id,
            rng.randint(50, 4000) / 100,
            cost=rng.randint(10, 900) / 100,
            product_name=rng.choice(EDGE_CASE_STRINGS),
            brand=rng.choice(["acme HOME", "Acme", "Acme ", "élan", "Zed"]),
            category=rng.choice(["Dairy", "dairy", "Tools", "Toys"]),
            sku=f"{abs(product_id):08}",
        )
        for product_id in _PRODUCT_IDS
    ]
    customers = [
        {
            "customer_id": customer_id,
            "home_address": rng.choice(EDGE_CASE_STRINGS),
            "longitude": rng.uniform(-180, 180),
            "latitude": rng.uniform(-90, 90),
            "email": rng.choice(["", "shared@mail.example"]),
            "age": rng.choice([-1, 19, 20, 29, 30, 39, 40, 59, 60, 124]),
            "gender": rng.choice("FMf"),
            "account_created_date": day(rng.randint(-900, 40)),
            "is_vip_membership": rng.randint(0, 1),
            "family_size": rng.randint(1, 2),
            "occupation": rng.choice(["Cook", "cook", ""]),
            "annual_salary_estimate": rng.randint(0, 150_000),
            "ad_group": rng.randint(1, 3),
        }
        for customer_id in range(1, 61)
    ]
    stores = [
        {
            "store_id": store_id,
            "store_name": f"Store {store_id}",
            "city": city,
            "province": "West",
            "population": 9,
        }
        for store_id, city in enumerate(
            ["Twin", "Blank", "TWIN", "Twin", None, "Half"], 1
        )
    ]
    locations = [
        ("Twin", 2.0, 1.0),
        ("Twin", 1.0, 5.0),
        ("Twin", 1.0, None),
        ("Twin", None, 0.0),
    ]
    locations += [("Blank", None, None), ("Half", None, 3.0)]
    cities = [dict(zip(("city", "lat", "long"), location)) for location in locations]
    return {
        "dim_product": products,
        "dim_customer": customers,
        "dim_store": stores,
        "dim_city": cities,
    }


def _generate_retail_facts(rng: random.Random) -> dict[str, list[dict]]:
    sale_days = [*range(-432, -416, 2), *range(-10, 66, 2), 19, 33, 55]
    sales = []
    for _ in range(1600):
        sale = make_sale(
            rng.choice(sale_days),
            _choose_skewed_key(rng, [-1, *range(2, 11), 13, 14, 99]),
            rng.choice([-2, 0, 1, 1, 2, 3, 5, 70]),
            order_id=rng.randint(1, 6),
            customer_id=_choose_skewed_key(rng, [*range(2, 55), 999]),
            store_id=rng.choice([1, 2, 3, 5, 6, 99]),
            purchase_type=rng.choice(
                ["instore"] * 5 + ["online", "online", "INSTORE", "instore ", ""]
            ),
        )
        sale["loaded_at"] += timedelta(hours=rng.choice([0, 0, 0, 23, 24, 500]))
        sales.append(sale)
    plan, budget_log, ads = [], [], []
    for campaign_id, (start, end, product_ids) in CAMPAIGNS.items():
        plan += [
            planned(
                campaign_id, start, end, product_id, discount=rng.randint(1, 10) / 100
            )
            for product_id in product_ids
        ]
        for _ in range(40):
            day_number = rng.randint(start - 1, end + 2)
            billed_campaign_id = rng.choice([campaign_id] * 9 + [77])
            common_fields = {
                "campaign_id": billed_campaign_id,
                "agency_or_specialist": rng.choice(_AGENCIES),
            }
            budget_product_ids = rng.choices(
                [*product_ids, *product_ids, 11, None], k=rng.randint(0, 5)
            )
            budget_fields = {
                "budget_id": rng.randint(1, 4),
                "activity": rng.choice(
                    [*ACTIVITIES, "Online Ads Cost", "flyer launch"]
                ),
                "estimated_budget": rng.choice([100, 250]),
                "product_list_len": rng.choice([len(budget_product_ids)] * 5 + [0, 9]),
            }
            budget_log.append(
                entry(
                    day_number,
                    rng.randint(-40, 90),
                    budget_product_ids,
                    **common_fields,
                    **budget_fields,
                )
            )
            for _ in range(3):
                ad_fields = {
                    "product_id": rng.choice([*product_ids, 11]),
                    "ad_group": rng.randint(1, 4),
                    "ads_campaign_type": rng.choice([*AD_CHANNELS, "video-ads"]),
                    "impressions": rng.choice([0, 40, 900]),
                    "clicks": rng.choice([-1, 0, 2, 4, 30]),
                    "conversions": rng.randint(0, 2),
                }
                ads.append(
                    ad(
                        day_number,
                        rng.randint(0, 700) / 100,
                        **common_fields,
                        **ad_fields,
                    )
                )
    return {
        "dwd_sale": sales,
        "dwd_campaign": plan,
        "budget_log": budget_log,
        "dwd_ads": ads,
    }


def _generate_web_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_timestamp() -> datetime:
        """Sample from a small set of timestamps to produce ties, exact one-week gaps and day boundaries."""
        return _WEB_START + timedelta(
            hours=12 * rng.randint(0, 76), microseconds=rng.choice([0, 0, -1])
        )

    def random_user_id() -> int:
        return _choose_skewed_key(rng, [*range(2, 9), 99])

    uris = [
        "/product/1",
        "/product/2",
        "/product/1/reviews",
        "/product/01",
        "/product/2?x",
        "/product/",
        "",
        "/a",
    ]
    users = [
        {
            "id": user_id,
            "created_at": random_timestamp(),
            "traffic_source": rng.choice(_TRAFFIC_SOURCES),
            "age": 30,
        }
        for user_id in range(1, 25)
    ]
    events = [
        {
            "event_id": event_id,
            "user_id": random_user_id(),
            "created_at": random_timestamp(),
            "traffic_source": rng.choice(_TRAFFIC_SOURCES),
            "event_type": rng.choice(
                ["product", "product", "product", "Product", "home"]
            ),
            "uri": rng.choice(uris),
        }
        for event_id in range(500)
    ]
    orders = [
        {
            "order_id": order_id,
            "user_id": random_user_id(),
            "status": rng.choice(_STATUSES),
            "num_of_item": rng.randint(1, 3),
            "created_at": random_timestamp(),
        }
        for order_id in range(120)
    ]
    items = [
        {
            "order_id": rng.choice([order["order_id"]] * 12 + [1000]),
            "user_id": rng.choice([order["user_id"]] * 12 + [2]),
            "product_id": rng.randint(1, 3),
            "sale_price": rng.randint(1, 5000) / 100,
            "status": rng.choice(_STATUSES),
            "created_at": random_timestamp(),
        }
        for order in rng.choices(orders, k=240)
    ]
    return {
        "web_users": users,
        "web_events": events,
        "web_orders": orders,
        "web_order_items": items,
    }


def _generate_stock_tables(
    rng: random.Random, sales: list[dict]
) -> dict[str, list[dict]]:
    opening_stock = [
        {
            "store_id": store_id,
            "product_id": product_id,
            "stock_quantity": rng.choice([None, -4, 0, 3, 30, 500]),
        }
        for store_id in (1, 2, 4, 5, 99)
        for product_id in (*_PRODUCT_IDS[:12], 99)
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "delivery_date": day(rng.choice([*range(-440, -418), *range(-10, 66)])),
            "store_id": rng.choice([1, 2, 3, 4, 99, None]),
            "product_id": _choose_skewed_key(rng, [*_PRODUCT_IDS, 99, None]),
            "quantity": rng.choice([None, -40, 0, 6, 6, 24, 120]),
        }
        for delivery_id in range(600)
    ]
    return {
        "stock_opening": opening_stock,
        "stock_delivery": deliveries + deliveries[::9],
        "marketplace_sale": sales[::2],
    }
