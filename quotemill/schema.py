"""Table schemas, keys and the default produce keywords.

A *quote* is one product's price at one location on one day. A *series* is one product label at one
location. A cleaned table has one quote per series and day, so series length is bounded by the date range;
operators that sort or collect a whole series rely on that bound.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **fields) -> StructType:
    """Build a schema from the fields of `bases`, followed by nullable fields given as name=type."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Price sheet columns, in file order.
QUOTE_SCHEMA = build_schema(
    name_original=StringType(),
    name=StringType(),
    type=StringType(),
    color=StringType(),
    location=StringType(),
    date=DateType(),
    unit=StringType(),
    maximum=FloatType(),
    minimum=FloatType(),
    average=FloatType(),
)


def select_quote_fields(*columns: str) -> StructType:
    """Return a schema containing only the given quote columns."""
    return StructType([QUOTE_SCHEMA[column] for column in columns])


QUOTE_COLUMNS = tuple(QUOTE_SCHEMA.fieldNames())
QUOTE_KEY = ("name_original", "date", "location")
SERIES_KEY = ("name_original", "location")
PRODUCT_ATTRIBUTES = ("name", "type", "color", "unit")
PRICE_COLUMNS = ("maximum", "minimum", "average")
QUOTE_VALUES = PRODUCT_ATTRIBUTES + PRICE_COLUMNS
TEXT_COLUMNS = SERIES_KEY + PRODUCT_ATTRIBUTES

# Sort key for feed messages; later messages supersede earlier ones.
ARRIVAL_ORDER = ("received_at", "message_id")
MESSAGE_METADATA_SCHEMA = build_schema(
    message_id=LongType(), received_at=TimestampType()
)

TABLE_SCHEMAS = {
    "raw_quotes": QUOTE_SCHEMA,
    "master_quotes": QUOTE_SCHEMA,
    "quote_feed": build_schema(MESSAGE_METADATA_SCHEMA, QUOTE_SCHEMA),
    "csv_lines": build_schema(
        file_id=LongType(), line_no=LongType(), line_text=StringType()
    ),
    "quote_archives": build_schema(
        archive_id=LongType(),
        archive_path=StringType(),
        fetched_at=TimestampType(),
        zip_bytes=BinaryType(),
    ),
    "dashboard_requests": build_schema(
        request_id=LongType(),
        requested_at=TimestampType(),
        http_method=StringType(),
        commodity=StringType(),
        budget=StringType(),
    ),
    "basket_keywords": build_schema(basket=StringType(), keyword=StringType()),
}

# Keywords for the common produce that the dashboard shows by default.
COMMON_PRODUCE = (
    "Potato",
    "Tomato",
    "Onion",
    "Cauliflower",
    "Cabbage",
    "Ginger",
    "Garlic",
    "Coriander",
    "Mustard Green",
    "Radish",
    "Cucumber",
    "Pumpkin",
    "Brinjal",
    "Okra",
    "Bitter Gourd",
    "Beans",
    "Lemon",
    "Banana",
    "Apple",
    "Orange",
    "Fish",
)
