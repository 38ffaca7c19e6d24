"""The sales fact and quarterly totals maintained from a stream of sales lines."""

from dimforge.streaming.sales import (
    quarterly_totals_stream,
    run_quarterly_totals,
    run_sales_fact_stream,
    sales_fact_stream,
    sales_line_stream,
)

__all__ = [
    "quarterly_totals_stream",
    "run_quarterly_totals",
    "run_sales_fact_stream",
    "sales_fact_stream",
    "sales_line_stream",
]
