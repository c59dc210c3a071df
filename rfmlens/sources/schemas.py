"""Declared schemas of the shop's tables.

Every reader applies these instead of inferring types, so a file with a drifted column
type fails loudly rather than silently changing the metrics.
"""

from pyspark.sql import types as T

INVOICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LINE_COLUMNS = [f.name for f in INVOICE_LINE_SCHEMA.fields]

SEGMENT_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 2)),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("rfm_segment", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SEGMENT_SNAPSHOT_SCHEMA.fields]

SEGMENT_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("r_scores", T.ArrayType(T.IntegerType())),
        T.StructField("f_scores", T.ArrayType(T.IntegerType())),
        T.StructField("m_scores", T.ArrayType(T.IntegerType())),
        T.StructField("fm_scores", T.ArrayType(T.IntegerType())),
    ]
)

REPORT_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_id", T.LongType()),
        T.StructField("window_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("as_of_ts", T.TimestampNTZType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DecimalType(18, 4)),
        T.StructField("is_service", T.BooleanType()),
    ]
)

#: Columns of the final segment table, in order.
SEGMENT_COLUMNS = [
    "customer_id",
    "country",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_segment",
]
