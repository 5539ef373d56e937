"""Schemas, string length limits and business keys for the marketplace's eight datasets."""

from __future__ import annotations

from dataclasses import dataclass

STRING = "string"
INT = "int"
DOUBLE = "double"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A business column. ``limit`` is the maximum length of a string column, in characters."""

    name: str
    type: str
    limit: int | None = None


@dataclass(frozen=True)
class Dataset:
    """A dataset's schema and business key. ``stored_table`` is its name in a folder of Parquet tables."""

    name: str
    stored_table: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name in self.key]

    def columns_of(self, *types: str) -> list[str]:
        return [field.name for field in self.fields if field.type in types]


USERS = Dataset(
    name="users",
    stored_table="shop_users",
    key=("user_name",),
    fields=(
        Field("user_name", STRING, 64),
        Field("customer_zip_code", STRING, 20),
        Field("customer_city", STRING, 128),
        Field("customer_state", STRING, 128),
    ),
)

SELLERS = Dataset(
    name="sellers",
    stored_table="shop_sellers",
    key=("seller_id",),
    fields=(
        Field("seller_id", STRING, 64),
        Field("seller_zip_code", STRING, 20),
        Field("seller_city", STRING, 128),
        Field("seller_state", STRING, 128),
    ),
)

PRODUCTS = Dataset(
    name="products",
    stored_table="shop_products",
    key=("product_id",),
    fields=(
        Field("product_id", STRING, 64),
        Field("product_category", STRING, 64),
        Field("product_name_length", INT),
        Field("product_description_length", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
)

ORDERS = Dataset(
    name="orders",
    stored_table="shop_orders",
    key=("order_id",),
    fields=(
        Field("order_id", STRING, 32),
        Field("user_name", STRING, 64),
        Field("order_status", STRING, 64),
        Field("order_date", TIMESTAMP),
        Field("order_approved_date", TIMESTAMP),
        Field("pickup_date", TIMESTAMP),
        Field("delivered_date", TIMESTAMP),
        Field("estimated_time_delivery", TIMESTAMP),
    ),
)

ORDER_ITEMS = Dataset(
    name="order_items",
    stored_table="order_items",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id", STRING, 64),
        Field("order_item_id", INT),
        Field("product_id", STRING, 64),
        Field("seller_id", STRING, 64),
        Field("pickup_limit_date", TIMESTAMP),
        Field("price", DOUBLE),
        Field("shipping_cost", DOUBLE),
    ),
)

PAYMENTS = Dataset(
    name="payments",
    stored_table="order_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id", STRING, 64),
        Field("payment_sequential", INT),
        Field("payment_type", STRING, 64),
        Field("payment_installments", INT),
        Field("payment_value", DOUBLE),
    ),
)

FEEDBACK = Dataset(
    name="feedback",
    stored_table="order_feedback",
    key=("feedback_id", "order_id"),
    fields=(
        Field("feedback_id", STRING, 32),
        Field("order_id", STRING, 32),
        Field("feedback_score", INT),
        Field("feedback_form_sent_date", TIMESTAMP),
        Field("feedback_answer_date", TIMESTAMP),
    ),
)

_SESSION_FIELDS = (
    Field("administrative", INT),
    Field("administrative_duration", DOUBLE),
    Field("informational", INT),
    Field("informational_duration", DOUBLE),
    Field("productrelated", INT),
    Field("productrelated_duration", DOUBLE),
    Field("bouncerates", DOUBLE),
    Field("exitrates", DOUBLE),
    Field("pagevalues", DOUBLE),
    Field("specialday", DOUBLE),
    Field("visit_month", STRING, 16),
    Field("operatingsystems", INT),
    Field("browser", INT),
    Field("visit_region", INT),
    Field("traffictype", INT),
    Field("visitortype", STRING, 32),
    Field("weekend", STRING, 6),
    Field("revenue", STRING, 6),
)

# Visits have no ID in the source data, so all columns form a composite key.
SESSIONS = Dataset(
    name="sessions",
    stored_table="web_sessions",
    key=tuple(field.name for field in _SESSION_FIELDS),
    fields=_SESSION_FIELDS,
)

COMMERCE_DATASETS = (USERS, SELLERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
DATASETS = {dataset.name: dataset for dataset in (*COMMERCE_DATASETS, SESSIONS)}

# Visit column roles. Four categorical columns are integer-coded, so roles cannot be inferred from data types.
LABEL = "revenue"
NO_PURCHASE, PURCHASE = "FALSE", "TRUE"
LABEL_CLASSES = (NO_PURCHASE, PURCHASE)
CATEGORICAL_COLUMNS = (
    "visit_month",
    "operatingsystems",
    "browser",
    "visit_region",
    "traffictype",
    "visitortype",
    "weekend",
)
NUMERIC_COLUMNS = tuple(
    name for name in SESSIONS.columns if name not in (*CATEGORICAL_COLUMNS, LABEL)
)
COLUMNS_BY_ROLE = {
    "numeric": NUMERIC_COLUMNS,
    "categorical": CATEGORICAL_COLUMNS,
    "label": (LABEL,),
}

# Excluded from the models because they are highly correlated with productrelated_duration and bouncerates.
COLLINEAR_COLUMNS = ("productrelated", "exitrates")
MODEL_NUMERIC_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in COLLINEAR_COLUMNS
)
