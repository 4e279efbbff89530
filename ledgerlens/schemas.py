"""Column names, headers and fixed schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Sheet headers of an upload and the English column each one fills, in
# template order.
HEADER_COLUMNS = {
    "公司名称": "company_name",
    "币种": "currency",
    "日期": "biz_date",
    "银行名称": "bank_name",
    "银行账号": "bank_account",
    "收支类型": "inout_type_name",
    "收支大类": "category_l1_name",
    "收支小类": "category_l2_name",
    "对方银行": "counterparty_bank",
    "对方账号": "counterparty_account",
    "备注": "remark",
    "支出金额": "expense_amt",
    "收入金额": "income_amt",
    "调拨匹配": "allocation_match",
}
COLUMN_HEADERS = {v: k for k, v in HEADER_COLUMNS.items()}

# Headers an upload must carry, in the order their absence is reported.
REQUIRED_HEADERS = (
    "公司名称",
    "币种",
    "日期",
    "银行名称",
    "银行账号",
    "收支类型",
    "收支大类",
    "收支小类",
    "支出金额",
    "收入金额",
)

# Currencies accepted by the admission precheck.
DEFAULT_CURRENCIES = ("CNY", "USD", "HKD")

LINEAGE = ("batch_id", "source_file", "source_row_num")
CELL_COLUMNS = tuple(HEADER_COLUMNS.values())
UPLOAD_COLUMNS = LINEAGE + CELL_COLUMNS

# Account, type, category and subcategory: the whitelist key, by name.
KEY4_NAMES = ("bank_account", "inout_type_name", "category_l1_name", "category_l2_name")
# The same key by code, as stored in the fact.
KEY4_CODES = ("bank_account", "inout_type_code", "category_l1_code", "category_l2_code")
# Groups of the period checks: the coded key plus currency.
DIMS = KEY4_CODES + ("currency",)

# Business columns of the fact, in table order: the columns whose change makes
# a new version.
FACT_BUSINESS_COLUMNS = (
    "company_name",
    "currency",
    "biz_date",
    "bank_name",
    "bank_account",
    "inout_type_code",
    "category_l1_code",
    "category_l2_code",
    "counterparty_bank",
    "counterparty_account",
    "remark",
    "expense_amt",
    "income_amt",
    "allocation_match",
)

FACT_COLUMNS = (
    ("txn_id", "string"),
    ("batch_id", "string"),
    ("source_file", "string"),
    ("source_row_num", "int"),
    ("company_name", "string"),
    ("currency", "string"),
    ("biz_date", "date"),
    ("bank_name", "string"),
    ("bank_account", "string"),
    ("inout_type_code", "string"),
    ("category_l1_code", "string"),
    ("category_l2_code", "string"),
    ("counterparty_bank", "string"),
    ("counterparty_account", "string"),
    ("remark", "string"),
    ("expense_amt", "decimal(20,2)"),
    ("income_amt", "decimal(20,2)"),
    ("allocation_match", "string"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
    ("is_current", "smallint"),
    ("valid_from", "timestamp"),
    ("valid_to", "timestamp"),
)

# Upper bound of an open version.
OPEN_END = "9999-12-31 00:00:00"

ISSUE_SCHEMA = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("source_file", StringType()),
        StructField("issue_seq", IntegerType()),
        StructField("row_num", IntegerType()),
        StructField("level", StringType()),
        StructField("rule_id", StringType()),
        StructField("field_name", StringType()),
        StructField("message", StringType()),
        StructField("suggestion", StringType()),
    ]
)
ISSUE_COLUMNS = tuple(f.name for f in ISSUE_SCHEMA.fields)

UPLOAD_ROW_SCHEMA = StructType(
    [StructField(c, StringType()) for c in LINEAGE[:2]]
    + [StructField("source_row_num", IntegerType())]
    + [StructField(c, StringType()) for c in CELL_COLUMNS]
)

HEADER_SCHEMA = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("source_file", StringType()),
        StructField("sheet_headers", ArrayType(StringType())),
    ]
)
