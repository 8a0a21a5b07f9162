"""Declared schemas of the raw tables and the column lists of decoded records.

Raw tables are always read with these schemas, never inferred, so a stream
and a batch run see the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

APP_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DB_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StringType())),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("dt", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
])

PROVINCES = T.StructType([
    T.StructField("province_id", T.LongType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("area_code", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("settled_at", T.TimestampType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_way", T.StringType()),
    T.StructField("amount", T.StringType()),
])

TABLES = {
    "app_logs": APP_LOGS,
    "db_changes": DB_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "provinces": PROVINCES,
    "payments": PAYMENTS,
}

# Body keys of an app launch, in output order.
STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]

# Body keys of an in-app event, in output order.
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "evid",
                "pgid", "npgid", "itemid"]

# Keys of an order_info row image, in output order.
ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]

# Keys of an order_detail row image.
LINE_FIELDS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price",
               "sku_num", "create_time"]

# Keys of a user_info row image, in output order.
USER_FIELDS = ["id", "login_name", "nick_name", "name", "phone_num", "email",
               "user_level", "birthday", "gender", "create_time", "operate_time"]

# Columns of the daily-active-device table.
DAU_COLUMNS = ["logDate", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
               "logHour", "ts"]

# Columns of a wide sale row.
SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id",
                "sku_id", "user_gender", "user_age", "user_level", "sku_price",
                "sku_name", "dt"]

# Columns of a stored coupon-abuse alert.
ALERT_COLUMNS = ["id", "mid", "uids", "itemIds", "events", "ts"]
