"""DuckDB SQL equivalents of the reports and analyses, run on the input tables to cross-check the Spark plans."""

from orderloom.functions.sql import ORDER_MONTH, NET_REVENUE, double, parse_money, ratio

_NET_REVENUE = double(f"sum({NET_REVENUE})")
_COMPLETED = "(SELECT * FROM fact_orders WHERE status = 'completed')"
_MONTH_NUMBER = "year(order_date) * 12 + month(order_date) - 1"


def _month_label(month_number: str) -> str:
    return f"printf('%04d-%02d', {month_number} // 12, {month_number} % 12 + 1)"


def daily_sales_sql(orders_table: str) -> str:
    avg_order_value = ratio(
        "sum(revenue) FILTER (status = 'completed')",
        "count(*) FILTER (status = 'completed')",
    )
    return f"""
SELECT order_date, count(*) AS orders, {_NET_REVENUE} AS net_revenue, {avg_order_value} AS avg_order_value,
       count(*) FILTER (status = 'returned') AS returns
FROM {orders_table} GROUP BY order_date
"""


REPORT_DAILY_SALES = daily_sales_sql("fact_orders")

REPORT_CATEGORY_PERFORMANCE = f"""
SELECT category, count(*) AS orders, {_NET_REVENUE} AS net_revenue,
       {ratio("100 * count(*) FILTER (status = 'returned')", "count(*)")} AS return_rate_pct
FROM fact_orders JOIN dim_product USING (product_id) GROUP BY category
"""

REPORT_CUSTOMER_SEGMENTS = f"""
SELECT segment, region, count(DISTINCT customer_id) AS active_customers, {_NET_REVENUE} AS net_revenue,
       {ratio(f"sum({NET_REVENUE})", "count(DISTINCT customer_id)")} AS revenue_per_customer
FROM fact_orders JOIN dim_customer USING (customer_id) GROUP BY segment, region
"""

REPORT_MONTHLY_GROWTH = f"""
WITH months AS (SELECT {ORDER_MONTH} AS month, sum({NET_REVENUE}) AS net FROM fact_orders GROUP BY 1)
SELECT this.month, {double("this.net")} AS net_revenue,
       {ratio("100 * (this.net - earlier.net)", "earlier.net")} AS mom_growth_pct
FROM months this ASOF LEFT JOIN months earlier ON this.month > earlier.month
"""

CUSTOMER_VALUE = f"""
SELECT segment, region, customer_id, {_NET_REVENUE} AS net_revenue
FROM fact_orders JOIN dim_customer USING (customer_id) GROUP BY ALL
"""

NET_TO_GROSS_BRIDGE = f"""
SELECT {ORDER_MONTH} AS month, {double("sum(revenue)")} AS gross_revenue,
       {double("sum(if(status = 'completed', revenue, 0))")} AS completed_revenue,
       {double("sum(if(status = 'returned', revenue, 0))")} AS returned_revenue,
       {double("sum(if(status IN ('completed', 'returned'), 0, revenue))")} AS other_revenue,
       {_NET_REVENUE} AS net_revenue
FROM fact_orders GROUP BY 1
"""

ROLLING_REVENUE = f"""
WITH daily AS (
    SELECT category, order_date AS day, sum({NET_REVENUE}) AS net
    FROM fact_orders JOIN dim_product USING (product_id) GROUP BY ALL
), calendar AS (
    SELECT category, unnest(generate_series((SELECT min(day) FROM daily), (SELECT max(day) FROM daily), INTERVAL 1 DAY))
        ::DATE AS order_date
    FROM (SELECT DISTINCT category FROM daily)
)
SELECT calendar.category, order_date,
       {double("sum(if(day = order_date, net, 0))")} AS net_revenue,
       {double("sum(if(day > order_date - 7, net, 0))")} AS net_revenue_7d,
       {double("sum(if(day > order_date - 28, net, 0))")} AS net_revenue_28d,
       {double("sum(if(day >= date_trunc('month', order_date), net, 0))")} AS net_revenue_mtd
FROM calendar LEFT JOIN daily
    ON calendar.category IS NOT DISTINCT FROM daily.category AND day BETWEEN order_date - 31 AND order_date
GROUP BY 1, 2
"""

DAILY_VOLUME_ALERTS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM fact_orders
), daily AS (
    SELECT order_date, count(order_id) AS orders FROM calendar LEFT JOIN fact_orders USING (order_date) GROUP BY 1
), expected AS (
    SELECT this.order_date, this.orders, if(count(earlier.orders) = 8, median(earlier.orders), NULL) AS expected_orders
    FROM daily this LEFT JOIN daily earlier ON this.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2
)
SELECT *, CASE WHEN orders > 2 * expected_orders THEN 'spike' WHEN 2 * orders < expected_orders THEN 'drop' END AS alert
FROM expected
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT customer_id, revenue, {_MONTH_NUMBER} AS month,
           min({_MONTH_NUMBER}) OVER (PARTITION BY customer_id) AS cohort
    FROM {_COMPLETED}
), grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort, (SELECT max(month) FROM sales))) AS month
    FROM sales GROUP BY cohort
)
SELECT {_month_label("cohort")} AS cohort_month, (month - cohort)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, {double("coalesce(sum(revenue), 0)")} AS revenue,
       {ratio("100 * count(DISTINCT customer_id)", "cohort_size")} AS retention_pct
FROM grid LEFT JOIN sales USING (cohort, month) GROUP BY cohort, month, cohort_size
"""

CUSTOMER_MOVEMENT = f"""
WITH buyers AS (SELECT list(DISTINCT {_MONTH_NUMBER}) AS months FROM {_COMPLETED} GROUP BY customer_id),
span AS (SELECT generate_series(min(list_min(months)), max(list_max(months))) FROM buyers),
states AS (
    SELECT number, list_contains(months, number) AS active, list_contains(months, number - 1) AS was_active,
           list_min(months) = number AS is_new
    FROM (SELECT months, unnest((FROM span)) AS number FROM buyers)
)
SELECT {_month_label("number")} AS month, count(*) FILTER (active) AS active_customers,
       count(*) FILTER (is_new) AS new_customers, count(*) FILTER (active AND was_active) AS retained_customers,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS reactivated_customers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_customers
FROM states GROUP BY number
"""

REPEAT_PURCHASE_GAPS = f"""
WITH visits AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM {_COMPLETED})
)
SELECT segment, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_customers, count(gap) AS gaps,
       {ratio("sum(gap)", "count(gap)")} AS mean_gap_days,
       list_sort(list(gap) FILTER (gap IS NOT NULL))[(count(gap) + 1) // 2]::INTEGER AS median_gap_days
FROM visits JOIN dim_customer USING (customer_id) GROUP BY segment
"""

CUSTOMER_RFM = f"""
WITH buyers AS (
    SELECT customer_id, ((SELECT max(order_date) FROM fact_orders) - max(order_date))::INTEGER AS recency_days,
           count(*) AS frequency, sum(revenue) AS spend
    FROM {_COMPLETED} GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, {double("spend")} AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(net) OVER best_first AS earned,
           sum(net) OVER () AS total
    FROM (SELECT customer_id, sum({NET_REVENUE}) AS net FROM fact_orders GROUP BY customer_id) WHERE net > 0
    WINDOW best_first AS (ORDER BY net DESC, customer_id)
)
SELECT customer_id, {double("net")} AS net_revenue, revenue_rank,
       {double("earned")} / {double("total")} AS cumulative_share,
       CASE WHEN earned - net < 0.80 * total THEN 'A' WHEN earned - net < 0.95 * total THEN 'B' ELSE 'C'
       END AS abc_class
FROM ranked
"""

TOP_PRODUCTS = f"""
WITH totals AS (
    SELECT {ORDER_MONTH} AS month, category, product_id, count(*) AS orders, sum({NET_REVENUE}) AS net
    FROM fact_orders JOIN dim_product USING (product_id) GROUP BY ALL
)
SELECT month, category,
       (row_number() OVER (PARTITION BY month, category ORDER BY net DESC, product_id))::INTEGER AS revenue_rank,
       product_id, orders, {double("net")} AS net_revenue
FROM totals QUALIFY revenue_rank <= 5
"""

PRODUCT_AFFINITY = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM {_COMPLETED})
)
SELECT this.product_id,
       (row_number() OVER (PARTITION BY this.product_id ORDER BY count(*) DESC, other.product_id))::INTEGER
           AS affinity_rank,
       other.product_id AS other_product_id, count(*) AS shared_customers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (this.buyers * other.buyers) AS lift
FROM bought this JOIN bought other ON this.customer_id = other.customer_id AND this.product_id <> other.product_id
GROUP BY this.product_id, other.product_id, this.buyers, other.buyers HAVING count(*) >= 2
QUALIFY affinity_rank <= 5
"""

UNIT_PRICE_OUTLIERS = """
WITH priced AS (
    SELECT order_id, product_id,
           (2 * (revenue::DECIMAL(38, 2) * 100)::HUGEINT + quantity) // (2::HUGEINT * quantity) AS price
    FROM fact_orders WHERE revenue > 0 AND quantity > 0
), usual AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS middle FROM priced GROUP BY 1 HAVING count(*) >= 5
)
SELECT order_id, product_id, price / 100 AS unit_price, middle / 100 AS median_price,
       if(price > 5 * middle, 'high', 'low') AS direction
FROM priced JOIN usual USING (product_id) WHERE price > 5 * middle OR 5 * price < middle
"""


def _latest_per_day(feed_table: str, key: str) -> str:
    return f"""(
    SELECT * FROM {feed_table} WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key}, delivered_on ORDER BY seq DESC) = 1
)"""


CUSTOMER_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {_latest_per_day("customer_feed", "customer_id")}
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY delivered_on)
    QUALIFY row_number() OVER by_day = 1 OR region IS DISTINCT FROM lag(region) OVER by_day
        OR segment IS DISTINCT FROM lag(segment) OVER by_day
)
SELECT customer_id, (row_number() OVER by_day)::INTEGER AS version, region, segment, delivered_on AS valid_from,
       lead(delivered_on) OVER by_day AS valid_to, lead(delivered_on) OVER by_day IS NULL AS is_current
FROM changes WINDOW by_day AS (PARTITION BY customer_id ORDER BY delivered_on)
"""

SEGMENT_SALES_AS_OF = f"""
SELECT {ORDER_MONTH} AS month, segment, count(*) AS orders, count(DISTINCT fact_orders.customer_id) AS active_customers,
       {_NET_REVENUE} AS net_revenue
FROM fact_orders ASOF LEFT JOIN {_latest_per_day("customer_feed", "customer_id")} feed
    ON fact_orders.customer_id = feed.customer_id AND order_date >= delivered_on
GROUP BY 1, 2
"""

PROFIT_AT_HISTORICAL_COST = f"""
WITH costed AS (
    SELECT {ORDER_MONTH} AS month, category, revenue, quantity * ({parse_money("unit_cost")})::DECIMAL(28, 2) AS cost
    FROM {_COMPLETED} sales ASOF LEFT JOIN {_latest_per_day("product_feed", "product_id")} feed
        ON sales.product_id = feed.product_id AND order_date >= delivered_on
)
SELECT month, category, count(*) AS orders, count(*) - count(cost) AS uncosted_orders,
       {double("sum(revenue) FILTER (cost IS NOT NULL)")} AS costed_revenue, {double("sum(cost)")} AS total_cost,
       {double("sum(revenue - cost)")} AS estimated_profit
FROM costed GROUP BY month, category
"""

DASHBOARD_CUBE = f"""
SELECT grouping(month, category, segment)::INTEGER AS rolled_up, month, category, segment, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, {double("sum(revenue)")} AS gross_revenue,
       {_NET_REVENUE} AS net_revenue
FROM (SELECT *, {ORDER_MONTH} AS month FROM fact_orders)
    LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_customer USING (customer_id)
GROUP BY CUBE (month, category, segment) HAVING count(*) > 0
"""
