"""Small, randomly generated test exports with deliberately corrupted values.

Keys are drawn from small pools to produce duplicates, and about one value in twelve is corrupted.
"""

from datetime import datetime, timedelta
from random import Random

from tillhouse.schemas import PRODUCT_MEASURE_COLUMNS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "None",
    "n/a",
    'a,"b"\r\nc\\',
    "É😀",
    " x\t",
    "～",
]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        "NaN",
        "inf",
        "7d",
        "1,5",
        "$5",
        "1e",
        ".",
        "0x10",
        "5\n",
        "\t5",
        "٣",
    ],
    *[
        "0",
        "-0",
        "-12.5",
        " 3 ",
        "+4",
        "01",
        "2.0",
        "2.5",
        "1e2",
        ".5",
        "5.",
        "1.015",
        "0.004",
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[None, "", " ", "NULL", "soon", "05/01/2024", "2024", "2024-1-5", "2023-02-29"],
    *[
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05 10:00:00Z",
        "2024-01-05 10:00:60",
    ],
    *[
        "2024-01-05",
        " 2024-01-05T10:00:00 ",
        "2023-12-31 23:59:59.999999",
        "2023-06-30",
    ],
]
STATUSES = ["delivered"] * 5 + ["shipped", "canceled", "unavailable", "Delivered"]
CITIES = ["porto azul", " Porto Azul ", "São Brás", "sao bras", "vila nova"]
CATEGORIES = ["luzes", "luzes", "mesas", "LUZES", "vasos"]


def generate_messy_tables(
    seed: int, corruption_rate: float = 0.08
) -> dict[str, list[dict]]:
    """Generate records for every raw table, shuffled relative to their ``source_row`` order."""
    rng = Random(seed)

    def maybe_corrupt(
        valid_value: object, edge_cases: list = EDGE_CASE_TEXTS
    ) -> str | None:
        return (
            rng.choice(edge_cases)
            if rng.random() < corruption_rate
            else str(valid_value)
        )

    def make_key(prefix: str, pool_size: int) -> str | None:
        return maybe_corrupt(f"{prefix}{rng.randrange(pool_size)}")

    def make_integer(low: int, high: int) -> str | None:
        return maybe_corrupt(rng.randint(low, high), EDGE_CASE_NUMBERS)

    def make_amount() -> str | None:
        amount = rng.choice([10, 20, 25.5, round(rng.lognormvariate(3, 1), 2)])
        return maybe_corrupt(amount, EDGE_CASE_NUMBERS)

    def make_timestamp(
        start: datetime = datetime(2023, 11, 1), days: int = 120
    ) -> datetime:
        return start + timedelta(hours=6 * rng.randint(-2, 4 * days))

    def make_order() -> dict:
        purchased_at = make_timestamp()
        return {
            "order_id": make_key("o", 150),
            "customer_id": make_key("c", 60),
            "order_status": maybe_corrupt(rng.choice(STATUSES)),
            "order_purchase_timestamp": maybe_corrupt(
                purchased_at, EDGE_CASE_TIMESTAMPS
            ),
            "order_approved_at": maybe_corrupt(
                make_timestamp(purchased_at, 1), EDGE_CASE_TIMESTAMPS
            ),
            "order_delivered_carrier_date": maybe_corrupt(
                make_timestamp(purchased_at, 4), EDGE_CASE_TIMESTAMPS
            ),
            "order_delivered_customer_date": maybe_corrupt(
                make_timestamp(purchased_at, 14), EDGE_CASE_TIMESTAMPS
            ),
            "order_estimated_delivery_date": maybe_corrupt(
                make_timestamp(purchased_at, 18).date(), EDGE_CASE_TIMESTAMPS
            ),
        }

    def make_order_update() -> dict:
        updated_at = rng.choice(
            [
                None,
                make_timestamp(days=1),
                make_timestamp(days=1),
                make_timestamp(days=20),
            ]
        )
        return {**make_order(), "updated_at": updated_at}

    def make_customer_or_seller(entity: str, pool_size: int) -> dict:
        return {
            f"{entity}_id": make_key(entity[0], pool_size),
            f"{entity}_unique_id": make_key("b", 30),
            f"{entity}_zip_code_prefix": maybe_corrupt(f"{rng.randrange(2000):05d}"),
            f"{entity}_city": maybe_corrupt(rng.choice(CITIES)),
            f"{entity}_state": maybe_corrupt(rng.choice(["PA", " pa", "VN"])),
        }

    def make_item() -> dict:
        return {
            "order_id": make_key("o", 155),
            "order_item_id": make_integer(1, 6),
            "product_id": make_key("p", rng.choice([8, 90])),
            "seller_id": make_key("s", 9),
            "shipping_limit_date": maybe_corrupt(
                make_timestamp(), EDGE_CASE_TIMESTAMPS
            ),
            "price": make_amount(),
            "freight_value": make_amount(),
        }

    def make_payment() -> dict:
        return {
            "order_id": make_key("o", 155),
            "payment_sequential": make_integer(1, 3),
            "payment_type": maybe_corrupt(
                rng.choice(["voucher", "credit_card", "bank_slip"])
            ),
            "payment_installments": make_integer(0, 3),
            "payment_value": make_amount(),
        }

    def make_review() -> dict:
        return {
            "review_id": make_key("r", 300),
            "order_id": make_key("o", 155),
            "review_score": make_integer(0, 6),
            "review_comment_message": maybe_corrupt("fine"),
            "review_creation_date": maybe_corrupt(
                make_timestamp().date(), EDGE_CASE_TIMESTAMPS
            ),
            "review_answer_timestamp": maybe_corrupt(
                make_timestamp(), EDGE_CASE_TIMESTAMPS
            ),
        }

    def make_product() -> dict:
        measures = {name: make_integer(1, 30) for name in PRODUCT_MEASURE_COLUMNS}
        category = maybe_corrupt(rng.choice(CATEGORIES))
        return {
            "product_id": make_key("p", 90),
            "product_category_name": category,
            **measures,
        }

    def make_translation() -> dict:
        return {
            "product_category_name": rng.choice([*CATEGORIES, None, "", "NA"]),
            "product_category_name_english": rng.choice(
                ["lights", "tables", None, "N/A"]
            ),
        }

    def make_table(record_factory, n_rows: int) -> list[dict]:
        positions = rng.sample(range(5 * n_rows), n_rows)
        return [{**record_factory(), "source_row": position} for position in positions]

    return {
        "orders": make_table(make_order, 330),
        "order_updates": make_table(make_order_update, 250),
        "order_items": make_table(make_item, 900),
        "order_payments": make_table(make_payment, 450),
        "order_reviews": make_table(make_review, 250),
        "customers": make_table(lambda: make_customer_or_seller("customer", 60), 160),
        "sellers": make_table(lambda: make_customer_or_seller("seller", 8), 20),
        "products": make_table(make_product, 240),
        "product_category_translation": make_table(make_translation, 9),
    }
