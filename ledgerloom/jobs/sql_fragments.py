"""SQL text shared by the SQL statements that state each job's result: the cleaning and typing rules of
the silver load written as plain SQL expressions over the input tables."""

from __future__ import annotations


def clean(x: str) -> str:
    """Trim outer spaces, delete double quotes, empty → NULL."""
    return f"nullif(replace(trim({x}, ' '), '\"', ''), '')"


def to_int(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def to_dec(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DECIMAL(18,2)) END)"


def to_date(x: str) -> str:
    c = clean(x)
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"
    )


TYPED_LINES = f"""SELECT
  {to_int('OrderLineID')} AS order_line_id, {to_int('OrderID')} AS order_id,
  {to_int('CustomerID')} AS customer_id, {to_int('ProductID')} AS product_id,
  {clean('ProductName')} AS product_name, {clean('Brand')} AS brand,
  {to_int('Quantity')} AS quantity, {to_dec('UnitPrice')} AS unit_price,
  {to_dec('LineAmount')} AS line_amount, {to_date('OrderDate')} AS order_date,
  {to_date('DeliveryDate')} AS delivery_date, {clean('CustomerName')} AS customer_name,
  {clean('Gender')} AS gender, {to_date('DateOfBirth')} AS birthday,
  lower({clean('Email')}) AS email, {clean('Phone')} AS phone,
  upper({clean('CountryCode')}) AS country_code
FROM bronze_sales"""

COUNTRY_JSON_TYPE = (
    '[{"name":{"common":"VARCHAR","official":"VARCHAR"},'
    '"cca2":"VARCHAR","cca3":"VARCHAR","region":"VARCHAR"}]'
)

LATEST_PAYLOAD = """SELECT * FROM country_payloads WHERE status = 200
ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1"""

COUNTRY_ELEMENTS = f"""SELECT unnest(from_json(body, '{COUNTRY_JSON_TYPE}')) AS r
FROM ({LATEST_PAYLOAD}) p WHERE regexp_matches(body, '^\\s*\\[')"""

LOOKUP = f"""SELECT r.cca2 AS cca2, r.name.common AS country, r.region AS region
FROM ({COUNTRY_ELEMENTS}) e"""

PRODUCTS = """SELECT DISTINCT product_id, product_name, brand FROM lines WHERE product_id IS NOT NULL"""

CUSTOMERS = """SELECT DISTINCT customer_id, customer_name, gender, birthday FROM lines WHERE customer_id IS NOT NULL"""

CONTACTS = f"""SELECT DISTINCT l.customer_id, l.email, l.phone, {clean('k.country')} AS country_name,
  {clean('k.region')} AS region
FROM lines l LEFT JOIN ({LOOKUP}) k ON upper(k.cca2) = l.country_code
WHERE l.customer_id IS NOT NULL"""

GOLD_CUSTOMERS = """SELECT *, CASE WHEN age < 18 THEN 'Child' WHEN age BETWEEN 18 AND 24 THEN 'Young Adult'
  WHEN age BETWEEN 25 AND 34 THEN 'Adult' WHEN age BETWEEN 35 AND 49 THEN 'Mid Age'
  WHEN age BETWEEN 50 AND 64 THEN 'Senior' ELSE 'Elder' END AS age_group
FROM (SELECT *, CAST(2025 - year(birthday) AS INTEGER) AS age FROM customers)"""

GOLD_PRODUCTS = """SELECT *, CASE WHEN upper(rtrim(brand, ' ')) IN ('APPLE', 'SAMSUNG') THEN 'Premium'
  ELSE 'Standard' END AS brand_tier FROM products"""

FACT_ROWS = """SELECT l.order_line_id, l.order_id, c.customer_id, c.customer_name, c.gender, c.birthday,
  p.product_id, p.product_name, p.brand, l.quantity, l.unit_price, l.line_amount, l.order_date,
  l.delivery_date, CAST(date_diff('day', l.order_date, l.delivery_date) AS INTEGER) AS days_to_deliver
FROM lines l JOIN customers c ON c.customer_id = l.customer_id
JOIN products p ON p.product_id = l.product_id"""

STATUS = """CASE WHEN days_to_deliver <= 3 THEN 'Fast' WHEN days_to_deliver BETWEEN 4 AND 7 THEN 'Standard'
  ELSE 'Delayed' END"""

# Common table expressions that every sales SQL statement starts from.
STAR_CTES = f"""lines AS ({TYPED_LINES}),
products AS ({PRODUCTS}),
customers AS ({CUSTOMERS}),
contacts AS ({CONTACTS}),
gold_customers AS ({GOLD_CUSTOMERS}),
gold_products AS ({GOLD_PRODUCTS}),
facts AS ({FACT_ROWS})"""

MASTER = f"""SELECT f.order_id, f.order_date, f.delivery_date, f.days_to_deliver, {STATUS} AS delivery_status,
  f.quantity, f.unit_price, f.line_amount, g.customer_name, g.gender, g.age_group,
  k.country_name, k.region, k.email, f.product_name, f.brand, gp.brand_tier
FROM facts f
JOIN gold_customers g ON g.customer_id = f.customer_id AND g.customer_name IS NOT DISTINCT FROM f.customer_name
  AND g.gender IS NOT DISTINCT FROM f.gender AND g.birthday IS NOT DISTINCT FROM f.birthday
JOIN gold_products gp ON gp.product_id = f.product_id AND gp.product_name IS NOT DISTINCT FROM f.product_name
  AND gp.brand IS NOT DISTINCT FROM f.brand
LEFT JOIN contacts k ON k.customer_id = f.customer_id"""
