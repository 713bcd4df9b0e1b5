"""Column names shared across modules."""

DATE_TEXT = "date_text"
BLOCK = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
PRICE = "item_price"
COUNT = "item_cnt_day"

SALE_ID = "sale_id"
POSTED_AT = "posted_at"
SALE_DATE = "sale_date"
PAIR_ID = "pair_id"

CITY = "city_id"
CATEGORY = "item_category_id"
TYPE = "item_type_id"
SUB_TYPE = "item_sub_type_id"

NET_UNITS = "net_units"
TARGET = "item_cnt_month"
SPLIT = "split_name"

PAIR = (SHOP, ITEM)
CELL = (BLOCK, SHOP, ITEM)


def quoted(name: str) -> str:
    """Backtick-quote an external column name so dots aren't parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"
