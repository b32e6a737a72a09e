"""SQL statements of the cleaning and pricing rules, for checking the Spark jobs.

Each statement restates a job's rules in plain SQL (DuckDB dialect) over the raw tables
registered as views ``sales_log``, ``discount_log``, ``part_inventory`` and
``category_images``. The test suite runs both and compares the rows. The fragments below
are common table expressions that the statements share.
"""

from __future__ import annotations

from salesmart.functions import rules

# Plain decimal and integer text, as the Spark rules accept them.
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_INT = "'[+-]?[0-9]+'"


def _num(expr: str, type_name: str = "DOUBLE") -> str:
    """Trimmed plain-number text cast to ``type_name``, else NULL."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, {_DEC}) THEN try_cast({t} AS {type_name}) END)"


def _int(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, {_INT}) THEN try_cast({t} AS INTEGER) END)"


def _key(expr: str) -> str:
    return f"lower(rtrim({expr}, ' '))"


def _date(expr: str) -> str:
    """Lenient date repair: trim, '/' to '-', drop a time, then try six layouts in order."""
    d = (f"regexp_replace(replace(trim({expr}, ' '), '/', '-'), "
         f"' [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$', '')")
    layouts = [
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y"),
        ("[0-9]{8}", "%Y%m%d"),
        ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
        ("[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
        ("[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
    ]
    tries = ", ".join(
        f"CASE WHEN regexp_full_match({d}, '{p}') THEN CAST(try_strptime({d}, '{f}') AS DATE) END"
        for p, f in layouts)
    return f"coalesce({tries})"


def _band(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL OR {expr} <= 0 THEN 'None' WHEN {expr} <= 0.05 THEN 'Low' "
            f"WHEN {expr} <= 0.15 THEN 'Medium' ELSE 'High' END")


def _percent(expr: str) -> str:
    words = rules.NUMBER_WORDS
    branches = " ".join(f"WHEN contains(lower({expr}), '{w}') THEN {float(n)}" for w, n in words)
    plain = _num(expr)
    return (f"CASE {branches} "
            f"WHEN contains({expr}, '%') THEN {_num(f"replace({expr}, '%', '')")} "
            f"WHEN contains({expr}, ',') THEN {_num(f"replace({expr}, ',', '.')")} "
            f"WHEN {plain} BETWEEN 0 AND 100 THEN {plain} END")


CLEAN_SALES_CTES = f"""
clean_sales_base AS (
    SELECT s.*,
           {_key('s.Customer_Type')} AS _type_key,
           {_num('s.Review_Score')} AS _score
    FROM sales_log s
),
clean_sales_means AS (
    SELECT _type_key, avg(_score) AS _mean
    FROM clean_sales_base WHERE Customer_Type IS NOT NULL GROUP BY _type_key
),
clean_sales AS (
    SELECT b.Order_ID, b.Product_ID,
           {_date('b.Order_Date')} AS Order_Date,
           b.Customer_Type,
           CASE WHEN {_key('b.Country')} IN ('u.s.a.', 'usa', 'united states of america')
                THEN 'United States' ELSE b.Country END AS Country,
           CASE WHEN {_key('b.Units_Sold')} = 'one' THEN 1 WHEN {_key('b.Units_Sold')} = 'two' THEN 2
                ELSE {_int('b.Units_Sold')} END AS Units_Sold,
           {_num("replace(b.Shipping_Cost_USD, '$', '')", 'DECIMAL(10,2)')} AS Shipping_Cost_USD,
           CASE WHEN contains(lower(b.Payment_Method), 'pay pall') THEN 'PayPal'
                WHEN contains(lower(b.Payment_Method), 'credit') THEN 'Credit Card'
                ELSE b.Payment_Method END AS Payment_Method,
           CASE WHEN {_key('b.Customs_Clearance')} IN ('y', 'yes') THEN 'Yes' ELSE 'No' END AS Customs_Clearance,
           CASE WHEN {_key('b.Invoice_Approved')} IN ('y', 'yes') THEN 'Yes' ELSE 'No' END AS Invoice_Approved,
           CASE WHEN contains(lower(b.Return_Status), 'return') THEN 'Returned' ELSE 'Not Returned' END AS Return_Status,
           coalesce(upper(substr(b.Agent, 1, 1)) || lower(substr(b.Agent, 2, length(rtrim(b.Agent, ' ')))), '') AS Agent,
           CASE WHEN b.Review_Score IS NULL THEN m._mean ELSE b._score END AS Review_Score,
           b.source_file, b.ingested_at
    FROM clean_sales_base b LEFT JOIN clean_sales_means m ON b._type_key = m._type_key
)"""

CLEAN_DISCOUNTS_CTES = f"""
clean_discounts_unique AS (
    SELECT DISTINCT Effective_Month, Customer_Category, Min_Discount, Max_Discount, Standard_Discount,
           Promo_Discount, Seasonal_Event, Date_Approved, Remarks, Discount_Percent
    FROM discount_log
),
clean_discounts AS (
    SELECT Effective_Month,
           trim(Customer_Category, ' ') AS Customer_Category,
           {_num('Min_Discount', 'DECIMAL(9,4)')} AS Min_Discount,
           {_num('Max_Discount', 'DECIMAL(9,4)')} AS Max_Discount,
           {_num('Standard_Discount', 'DECIMAL(9,4)')} AS Standard_Discount,
           nullif({_num('Promo_Discount', 'DECIMAL(9,4)')}, 0) AS Promo_Discount,
           nullif(trim(Seasonal_Event, ' '), '') AS Seasonal_Event,
           CASE WHEN regexp_full_match(Date_Approved,
                     '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?)?')
                THEN strftime(try_strptime(substr(Date_Approved, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') END AS Date_Approved,
           nullif(trim(Remarks, ' '), '') AS Remarks,
           {_percent('Discount_Percent')} AS Discount_Percent
    FROM clean_discounts_unique
)"""

def _keyword_case(name: str) -> str:
    whens = []
    for category, words in rules.CATEGORY_KEYWORDS:
        cond = " OR ".join(f"contains(lower({name}), '{w}')" for w in words)
        whens.append(f"WHEN {cond} THEN '{category}'")
    return "CASE " + " ".join(whens) + " ELSE 'Uncategorized' END"


def _dashes(expr: str) -> str:
    return f"replace(replace(trim({expr}, ' '), '–', '-'), '—', '-')"


def _start_year(expr: str) -> str:
    yc = _dashes(expr)
    return (f"CASE WHEN length({yc}) >= 4 AND regexp_full_match(substr({yc}, 1, 4), '[0-9]{{4}}') "
            f"THEN CAST(substr({yc}, 1, 4) AS INTEGER) END")


def _end_year(expr: str) -> str:
    yc = _dashes(expr)
    piece = _int(f"substr({yc}, strpos({yc}, '-') + 1, 4)")
    return f"CASE WHEN strpos({yc}, '-') > 0 THEN {piece} END"


CLEAN_INVENTORY_CTES = f"""
clean_inventory_images AS (
    SELECT {_key('Category')} AS _k, min(Image_URL) AS Image_URL FROM category_images GROUP BY 1
),
clean_inventory_rows AS (
    SELECT trim(Product_ID, ' ') AS Product_ID,
           trim(Product_Name, ' ') AS Product_Name,
           trim(Brand, ' ') AS Brand,
           CASE WHEN nullif(trim(Category, ' '), '') IS NOT NULL THEN trim(Category, ' ')
                ELSE {_keyword_case('Product_Name')} END AS Category,
           trim(Car_Model, ' ') AS Car_Model,
           {_dashes('Year_Compatibility')} AS Year_Compatibility,
           {_start_year('Year_Compatibility')} AS Start_Year,
           {_end_year('Year_Compatibility')} AS End_Year,
           {_num('Cost_Price_USD', 'DECIMAL(18,2)')} AS Cost_Price_USD,
           {_num('Sales_Price_USD', 'DECIMAL(18,2)')} AS Sales_Price_USD,
           {_int('Stock_Level')} AS Stock_Level,
           trim(Country_of_Origin, ' ') AS Country_of_Origin,
           trim(Supplier_Code, ' ') AS Supplier_Code,
           {_int('Warranty_Months')} AS Warranty_Months,
           {_num('Weight_kg', 'DECIMAL(18,2)')} AS Weight_kg,
           CASE WHEN lower(trim(Discontinued, ' ')) IN ('true', 'yes', '1') THEN 'True' ELSE 'False' END AS Discontinued,
           {_date('Date_Added')} AS Date_Added,
           {_date('Last_Updated')} AS Last_Updated,
           trim(Performance_Tier, ' ') AS Performance_Tier
    FROM part_inventory
),
clean_inventory AS (
    SELECT r.*, i.Image_URL FROM clean_inventory_rows r LEFT JOIN clean_inventory_images i ON {_key('r.Category')} = i._k
)"""


def _rate(c: str) -> str:
    return f"CAST(CASE WHEN {c} > 1 THEN {c} * 0.01 ELSE {c} END AS DECIMAL(11,6))"


POLICY_CTES = CLEAN_DISCOUNTS_CTES + f""",
policy_ranked AS (
    SELECT *, {_key('Customer_Category')} AS _k,
           row_number() OVER (PARTITION BY Effective_Month, {_key('Customer_Category')}
               ORDER BY Date_Approved DESC NULLS LAST, Promo_Discount DESC NULLS LAST,
                        Standard_Discount DESC NULLS LAST, Min_Discount DESC NULLS LAST,
                        Max_Discount DESC NULLS LAST) AS _rn,
           min(Customer_Category) OVER (PARTITION BY Effective_Month, {_key('Customer_Category')}) AS _shown
    FROM clean_discounts
),
policy_rates AS (
    SELECT Effective_Month, _shown AS Customer_Category, _k,
           {_rate('Min_Discount')} AS Min_Rate, {_rate('Max_Discount')} AS Max_Rate,
           {_rate('Standard_Discount')} AS Standard_Rate, {_rate('Promo_Discount')} AS Promo_Rate,
           Date_Approved
    FROM policy_ranked WHERE _rn = 1
),
policies AS (
    SELECT *, CAST(CASE WHEN Promo_Rate IS NOT NULL THEN Promo_Rate
                        WHEN Min_Rate IS NOT NULL AND Max_Rate IS NOT NULL THEN
                             CASE WHEN Standard_Rate < Min_Rate THEN Min_Rate
                                  WHEN Standard_Rate > Max_Rate THEN Max_Rate ELSE Standard_Rate END
                        ELSE Standard_Rate END AS DECIMAL(11,6)) AS Applied_Discount
    FROM policy_rates
)"""

# Columns of a fact row from a sale ``s``, its policy ``e`` and its product ``p``.
FACT_ROW_COLUMNS = f"""
    s.Order_ID, s.Product_ID, p.Product_Name, p.Brand, p.Category,
    p.Sales_Price_USD AS Sale_Price, p.Cost_Price_USD AS Cost_Price, p.Image_URL,
    s.Order_Date AS Date, s.Customer_Type, {_band('e.Applied_Discount')} AS Discount_Band,
    s.Country, s.Units_Sold,
    CAST(CAST(p.Sales_Price_USD AS DECIMAL(29,2)) * s.Units_Sold AS DECIMAL(29,2)) AS revenue,
    CAST(CAST(p.Cost_Price_USD AS DECIMAL(29,2)) * s.Units_Sold AS DECIMAL(29,2)) AS total_cost,
    strftime(s.Order_Date, '%B') AS month, CAST(year(s.Order_Date) AS INTEGER) AS year,
    e.Applied_Discount,
    CAST(round((1 - coalesce(e.Applied_Discount, 0))
               * CAST(CAST(p.Sales_Price_USD AS DECIMAL(29,2)) * s.Units_Sold AS DECIMAL(29,2)), 6)
         AS DECIMAL(38,6)) AS Discount_revenue,
    e.Effective_Month IS NOT NULL AS _policy_found, p._pk IS NOT NULL AS _product_found"""

FACT_CTES = CLEAN_SALES_CTES + "," + POLICY_CTES + "," + CLEAN_INVENTORY_CTES + f""",
fact_sales AS (
    SELECT *, strftime(Order_Date, '%Y-%m') AS _mk, {_key('Customer_Type')} AS _ck,
           {_key('Product_ID')} AS _pk
    FROM clean_sales WHERE Order_Date >= DATE '2021-01-01' AND Order_Date < DATE '2025-01-01'
),
fact_rows AS (
    SELECT {FACT_ROW_COLUMNS}
    FROM fact_sales s
    LEFT JOIN policies e ON s._mk = e.Effective_Month AND s._ck = e._k
    LEFT JOIN (SELECT *, {_key('Product_ID')} AS _pk FROM clean_inventory) p ON s._pk = p._pk
),
fact AS (
    SELECT Order_ID, Product_ID, Product_Name, Brand, Category, Sale_Price, Cost_Price, Image_URL, Date,
           Customer_Type, Discount_Band, Country, Units_Sold, revenue, total_cost, month, year,
           Applied_Discount, Discount_revenue
    FROM fact_rows
)"""

KPI_ROW_CTES = FACT_CTES + f""",
kpi_rows AS (
    SELECT *, Discount_revenue AS _rev, CAST(Discount_revenue - total_cost AS DECIMAL(38,6)) AS _profit,
           revenue AS _list, Sale_Price * (1 - coalesce(Applied_Discount, 0)) - Cost_Price AS _contrib,
           {_key('Order_ID')} AS _ok
    FROM fact
)"""


def ratio(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"


KPI_MEASURES = f"""
    CAST(sum(_rev) AS DECIMAL(38,6)) AS revenue, CAST(sum(_profit) AS DECIMAL(38,6)) AS profit,
    CAST(sum(Units_Sold) AS BIGINT) AS units,
    CAST(count(DISTINCT _ok) + max(CASE WHEN _ok IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders,
    sum(_list) AS list_revenue,
    CAST(min(_contrib) AS DECIMAL(38,6)) AS min_margin, CAST(max(_contrib) AS DECIMAL(38,6)) AS max_margin"""

KPI_OUTPUT = f"""
    a.revenue, a.profit, a.units, a.orders, {ratio('a.revenue', 'a.orders')} AS aov,
    {ratio('a.revenue', 'a.list_revenue')} AS realized_price, a.min_margin, a.max_margin,
    {ratio('a.max_margin - a.min_margin', 'a.max_margin')} AS margin_spread,
    p.revenue AS revenue_ly, {ratio('coalesce(a.revenue, 0) - p.revenue', 'p.revenue')} AS revenue_yoy,
    p.profit AS profit_ly, {ratio('coalesce(a.profit, 0) - p.profit', 'p.profit')} AS profit_yoy"""
