"""Report entry points. Each reads from a ``source``: a lake root or a directory of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    EXCHANGE_RATES,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    SUPPLIERS,
    WEB_EVENTS,
)
from tillhouse.plans.star import DIM_DATE, FACT_SALES, build_calendar, fact_sales
from tillhouse.reports import (
    baskets,
    customers,
    estimates,
    fulfilment,
    payments,
    products,
    sales,
    web,
)
from tillhouse.shop import has_gold_tables, load, load_all, load_raw, read_gold
from tillhouse.sources.lake import Lake


def monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue, units and orders per month, using the Gold zone if the source has one."""
    if has_gold_tables(spark, source, FACT_SALES, DIM_DATE):
        return sales.monthly_sales(
            *(
                read_gold(spark, Lake.at(source), table)
                for table in (FACT_SALES, DIM_DATE)
            )
        )
    order_items, orders, catalog = load_all(
        spark, source, ORDER_ITEMS, ORDERS, PRODUCTS
    )
    return sales.monthly_sales(
        fact_sales(order_items, orders, catalog),
        build_calendar(orders.select("order_ts")),
    )


def monthly_sales_in_one_currency(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly revenue in USD, using the exchange rate as of each order date."""
    if has_gold_tables(spark, source, FACT_SALES):
        sales_fact = read_gold(spark, Lake.at(source), FACT_SALES)
    else:
        sales_fact = fact_sales(*load_all(spark, source, *FACT_SALES.inputs))
    return sales.monthly_sales_in_usd(sales_fact, load(spark, source, EXCHANGE_RATES))


def daily_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily revenue per currency, with a rolling 7-day sum and a running total."""
    return sales.daily_sales_trend(*load_all(spark, source, ORDER_ITEMS, ORDERS))


def sales_by_geography(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue and buyers by city and country, with subtotals."""
    return sales.sales_by_geography(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, CUSTOMERS)
    )


def sales_by_country_at_order(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly revenue by the customer's country at order time."""
    return sales.sales_by_country_at_order(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, CUSTOMER_CHANGES)
    )


def category_margin(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue and gross margin per quarter and category."""
    return products.category_margin(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


def discount_bands(spark: SparkSession, source: str) -> DataFrame:
    """Report sales per category and discount band."""
    return products.discount_bands(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


def top_products_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Report the top ten products by revenue per category and month."""
    return products.top_products_by_category(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) and C (the rest)."""
    return products.product_abc_classes(*load_all(spark, source, ORDER_ITEMS, ORDERS))


def supplier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report catalog size, sales and return rate per supplier."""
    return products.supplier_scorecard(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS, SUPPLIERS)
    )


def product_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift."""
    return baskets.product_pairs(load(spark, source, ORDER_ITEMS))


def frequent_product_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.frequent_product_sets(load(spark, source, ORDER_ITEMS))


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score buyers on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(*load_all(spark, source, ORDER_ITEMS, ORDERS))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report retention for each monthly cohort of new buyers."""
    return customers.cohort_retention(load(spark, source, ORDERS))


def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down month-over-month revenue change by new, reactivated, retained and lapsed buyers."""
    return customers.revenue_bridge(*load_all(spark, source, ORDER_ITEMS, ORDERS))


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, payments, shipments and site activity per customer."""
    inputs = load_all(
        spark, source, CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, SHIPMENTS, WEB_EVENTS
    )
    return customers.customer_overview(*inputs)


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts by shared email addresses and web sessions."""
    return customers.linked_accounts(*load_all(spark, source, CUSTOMERS, WEB_EVENTS))


def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile order totals against payments."""
    return payments.order_payment_reconciliation(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PAYMENTS)
    )


def payment_method_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly attempts, failure rate, and collected and refunded amounts per payment method."""
    return payments.payment_method_summary(load(spark, source, PAYMENTS))


def double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that were charged the same amount twice within ten minutes."""
    return payments.double_charges(load(spark, source, PAYMENTS))


def carrier_delivery_times(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly volume and delivery times per carrier."""
    return fulfilment.carrier_delivery_times(load(spark, source, SHIPMENTS))


def order_fulfilment_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Report when each order was paid, shipped and delivered."""
    return fulfilment.order_fulfilment_timeline(
        *load_all(spark, source, ORDERS, PAYMENTS, SHIPMENTS)
    )


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count order status transitions in the change log."""
    return fulfilment.order_status_transitions(
        *load_all(spark, source, ORDERS, ORDER_CHANGES)
    )


def delivery_curves(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of each carrier's parcels delivered within N days, accounting for those still in transit."""
    return fulfilment.delivery_curves(load(spark, source, SHIPMENTS))


def parcels_in_transit(spark: SparkSession, source: str) -> DataFrame:
    """Count parcels in transit per carrier and day."""
    return fulfilment.parcels_in_transit(load(spark, source, SHIPMENTS))


def daily_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report sales, payments, shipments and site traffic per day."""
    return sales.daily_activity(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PAYMENTS, SHIPMENTS, WEB_EVENTS)
    )


def session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report the time range, activity counts and outcome of each web session."""
    return web.session_summary(load(spark, source, WEB_EVENTS))


def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions per device at each funnel step: view, cart, checkout and purchase."""
    return web.conversion_funnel(load(spark, source, WEB_EVENTS))


def last_view_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each purchase to the customer's last view of the product."""
    return web.last_view_attribution(load(spark, source, WEB_EVENTS))


def abandoned_carts(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each product is added to a cart and not purchased within a day."""
    return web.abandoned_carts(load(spark, source, WEB_EVENTS))


def product_browse_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's PageRank over visitors' navigation paths."""
    return web.product_browse_rank(load(spark, source, WEB_EVENTS))


def approx_monthly_distincts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct orders, buyers and products per month."""
    return estimates.monthly_distincts(*load_all(spark, source, ORDER_ITEMS, ORDERS))


def approx_active_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers."""
    return estimates.active_visitors(load(spark, source, WEB_EVENTS))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of order value per currency."""
    return estimates.order_value_quantiles(
        *load_all(spark, source, ORDER_ITEMS, ORDERS)
    )


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find customers and products that account for 1% or more of all raw site traffic."""
    return estimates.heavy_hitters(
        load_raw(spark, source, WEB_EVENTS), ("customer_id", "product_id")
    )
