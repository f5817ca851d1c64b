"""Continuous jobs over arrival files as they land."""

from starmart.streaming.jobs import (
    start_arrival_month_stream,
    start_fact_stream,
    start_port_month_stream,
    stream_arrivals_by_arrival_month,
    stream_fact_immigration,
    stream_port_month_arrivals,
)

__all__ = [
    "start_arrival_month_stream",
    "start_fact_stream",
    "start_port_month_stream",
    "stream_arrivals_by_arrival_month",
    "stream_fact_immigration",
    "stream_port_month_arrivals",
]
