"""CSV exports for a synthetic shop, small enough to compute every mart by hand."""

from datetime import datetime
from pathlib import Path

FIRST_RUN = datetime(2023, 3, 1, 6, 30, 0, 123456)
SECOND_RUN = datetime(2023, 3, 15, 6, 30)

FILES = {
    "ecommerce/shop_orders.csv": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,\
order_estimated_delivery_date
o1,c1,delivered,2017-01-01 10:00:00,2017-01-03 22:00:00,2017-01-10 00:00:00
o2,c2," delivered ",2017-01-01 12:00:00,2017-01-05 12:00:00,2017-01-05 00:00:00
o3,c3,canceled,2017-01-01 18:00:00,,2017-01-20 00:00:00
o4,c4,canceled,2017-01-02 00:00:00,2017-01-01 12:00:00,
o5,c9,,2018-12-31 08:00:00,2019-01-10 08:00:00,2019-01-10 08:00:00
o6,c1,Shipped,not-a-date,2017-01-04 00:00:00,2017-01-02 00:00:00
o7,c5,delivered,2018-01-15 09:00:00,,2018-02-01 00:00:00
o1,c1,canceled,2017-01-01 10:00:00,,
""",
    "ecommerce/shop_customers.csv": """\
customer_id,customer_unique_id,customer_zip_code_prefix,customer_state
c1,u1,01037,AA
c2,u1,01037,AA
c3,u1,22041,BB
c4,u2,22041," BB"
c5,u3,30110,NA
""",
    "ecommerce/shop_order_items.csv": """\
order_id,order_item_id,price,freight_value
o1,1,100.00,10.00
o1,2,50.00,5.00
o2,1,30.00,
o2,2,abc,1.00
o4,1,,2.00
o5,1,20.00,2.50
o6,1,999.00,1.00
o404,1,7.00,1.00
""",
    "ecommerce/shop_order_payments.csv": """\
order_id,payment_type,payment_value
o1,credit_card,100.00
o1,voucher,65.00
o2,credit_card,31.00
o3,,40.00
o4,bank_slip,
o404,bank_slip,8.00
""",
    "ecommerce/shop_order_reviews.csv": """\
review_id,order_id,review_score
r1,o1,5
r2,o1,4
r3,o2,3
r4,o4,x
r5,o7,1
r6,o6,2
""",
    "ecommerce/shop_products.csv": "product_id,product_category_name\np1,jeux\n",
    "ecommerce/shop_sellers.csv": "seller_id,seller_state\n",
    "ecommerce/shop_geolocation.csv": "geolocation_zip_code_prefix,geolocation_lat\n01037,-23.5\n",
    "ecommerce/product_category_names.csv": (
        "\ufeffproduct_category_name,product_category_name_english\r\njeux,toys"
    ),
    "marketing/marketing_campaigns.csv": "Campaign ID,Cost.EUR\n7,12.00\n",
}


def write_shop(output_dir: Path) -> str:
    for name, content in FILES.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def get_file_mtimes(root: object) -> dict[Path, int]:
    """Return the modification time of every file under `root`, to verify nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(root)).rglob("*")
        if path.is_file()
    }
