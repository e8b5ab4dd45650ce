"""Declared schemas of every table and record the engine reads or writes.

Nothing is inferred: raw inputs are read with these schemas and JSON bodies are
parsed against them, so a malformed file or message cannot change a type.
"""

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
NTZ, D = T.TimestampNTZType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw app log records as delivered by the collectors.
APP_LOGS = _struct(("log_offset", L), ("collector", S), ("received_ms", L), ("body", S))

# One column of a change image: name, value as text, and an explicit null flag.
CHANGE_COLUMN = _struct(("name", S), ("value", S), ("is_null", B))
CHANGE_ROW = _struct(("before_columns", T.ArrayType(CHANGE_COLUMN)),
                     ("after_columns", T.ArrayType(CHANGE_COLUMN)))
CHANGE_ENTRIES = _struct(("entry_id", L), ("log_file", S), ("log_pos", L), ("execute_ms", L),
                         ("schema_name", S), ("table_name", S), ("entry_type", S),
                         ("event_type", S), ("rows", T.ArrayType(CHANGE_ROW)))

# The JSON body of an app log.  Values are read as text; mid is kept as a
# variant so a number or object can be told apart from a string.
LOG_BODY = T.StructType([
    T.StructField("type", S), T.StructField("mid", T.VariantType()), T.StructField("uid", S),
    T.StructField("os", S), T.StructField("appid", S), T.StructField("area", S),
    T.StructField("ch", S), T.StructField("vs", S), T.StructField("evid", S),
    T.StructField("pgid", S), T.StructField("npgid", S), T.StructField("itemid", S),
])

ORDER_INFO = _struct(
    ("id", L), ("consignee", S), ("consignee_tel", S), ("total_amount", T.DecimalType(10, 2)),
    ("order_status", S), ("user_id", L), ("payment_way", S), ("delivery_address", S),
    ("order_comment", S), ("out_trade_no", S), ("trade_body", S), ("create_time", NTZ),
    ("operate_time", NTZ), ("expire_time", NTZ), ("tracking_no", S), ("parent_order_id", L),
    ("img_url", S), ("province_id", I))

ORDER_DETAIL = _struct(("id", L), ("order_id", L), ("sku_id", L), ("sku_name", S), ("img_url", S),
                       ("order_price", T.DecimalType(10, 2)), ("sku_num", S))

USER_INFO = _struct(("id", L), ("login_name", S), ("nick_name", S), ("passwd", S), ("name", S),
                    ("phone_num", S), ("email", S), ("head_img", S), ("user_level", S),
                    ("birthday", D), ("gender", S), ("create_time", NTZ))

SKU_INFO = _struct(("id", L), ("spu_id", L), ("price", T.DecimalType(10, 0)), ("sku_name", S),
                   ("sku_desc", S), ("weight", T.DecimalType(10, 2)), ("tm_id", L),
                   ("category3_id", L), ("sku_default_img", S), ("create_time", NTZ))

BASE_CATEGORY1 = _struct(("id", L), ("name", S))
BASE_CATEGORY2 = _struct(("id", L), ("name", S), ("category1_id", L))
BASE_CATEGORY3 = _struct(("id", L), ("name", S), ("category2_id", L))
BASE_PROVINCE = _struct(("id", L), ("name", S), ("region_id", S))
BASE_REGION = _struct(("id", S), ("region_name", S))

PAYMENT_INFO = _struct(("order_id", L), ("out_trade_no", S), ("user_id", L),
                       ("total_amount", T.DecimalType(16, 2)), ("payment_time", NTZ))

# The nine business tables and the two feeds, by table name.
TABLES = {
    "app_logs": APP_LOGS,
    "change_entries": CHANGE_ENTRIES,
    "import_entries": CHANGE_ENTRIES,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "base_category1": BASE_CATEGORY1,
    "base_category2": BASE_CATEGORY2,
    "base_category3": BASE_CATEGORY3,
    "base_province": BASE_PROVINCE,
    "base_region": BASE_REGION,
}

BUSINESS_TABLES = ("order_info", "order_detail", "user_info", "sku_info", "base_category1",
                   "base_category2", "base_category3", "base_province", "base_region")

# Typed output of the DAU table (one row per device and day).
DAU_COLUMNS = ("log_date", "mid", "uid", "os", "appid", "area", "ch", "vs", "log_type",
               "log_hour", "log_hour_minute", "ts")
