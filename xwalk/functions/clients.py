"""Client identification of API requests, as the session tracker resolves it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from xwalk.functions.text import trim_white_space


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def client_ip(x_forwarded_for: Column, x_real_ip: Column, remote_addr: Column) -> Column:
    """First forwarded address (trimmed, even if empty), else the real-IP header, else the socket address."""
    return (
        F.when(_present(x_forwarded_for), trim_white_space(F.split_part(x_forwarded_for, F.lit(","), F.lit(1))))
        .when(_present(x_real_ip), x_real_ip)
        .when(_present(remote_addr), remote_addr)
        .otherwise(F.lit("unknown"))
    )


def client_agent(user_agent: Column) -> Column:
    return F.when(_present(user_agent), user_agent).otherwise(F.lit("unknown"))
