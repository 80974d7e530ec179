"""Column expressions shared by the models.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \\z: $ would also accept a trailing line break.
# Text accepted as a timestamp: 'yyyy-MM-dd HH:mm:ss' or a bare date (midnight).
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# Text accepted as an integer: optional sign and digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Text accepted as decimal(10,2): at most two fractional digits.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})\z"

MONEY = "decimal(10,2)"
# Order statuses whose orders carry no GMV (a null status carries none either).
DEAD_STATUSES = ["canceled", "unavailable"]
# The order life cycle statuses the data tests accept.
ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable",
                  "invoiced", "processing", "created", "approved"]
# Payment types the data tests accept.
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes null; nothing is trimmed."""
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def _fail(what: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot convert {what}: '"), c, F.lit("'")))


def valid_timestamp_text(c: str | Column) -> Column:
    """True when the text converts to a zone-less timestamp."""
    c = col_(c)
    return c.rlike(TIMESTAMP_TEXT) & c.try_cast("timestamp_ntz").isNotNull()


def valid_integer_text(c: str | Column) -> Column:
    c = col_(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull()


def valid_money_text(c: str | Column) -> Column:
    c = col_(c)
    return c.rlike(DECIMAL_TEXT) & c.try_cast(MONEY).isNotNull()


def strict_timestamp(name: str, blank_is_null: bool = True) -> Column:
    """String to ``timestamp_ntz``; null (and '' when allowed) give null.

    Only 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-dd' are accepted; any other text,
    or an impossible calendar date, fails the job.
    """
    c = F.col(name)
    missing = c.isNull() | (c == F.lit("")) if blank_is_null else c.isNull()
    return (F.when(missing, F.lit(None).cast("timestamp_ntz"))
            .when(valid_timestamp_text(c), c.cast("timestamp_ntz"))
            .otherwise(_fail(name, c).cast("timestamp_ntz")))


def strict_int(name: str, blank_is_null: bool = False) -> Column:
    """String to int; '' fails unless ``blank_is_null``; fractions and overflow fail."""
    c = F.col(name)
    missing = c.isNull() | (c == F.lit("")) if blank_is_null else c.isNull()
    return (F.when(missing, F.lit(None).cast("int"))
            .when(valid_integer_text(c), c.cast("int"))
            .otherwise(_fail(name, c).cast("int")))


def strict_money(name: str) -> Column:
    """String to decimal(10,2), read exactly; '' , extra decimals and overflow fail."""
    c = F.col(name)
    return (F.when(c.isNull(), F.lit(None).cast(MONEY))
            .when(valid_money_text(c), c.cast(MONEY))
            .otherwise(_fail(name, c).cast(MONEY)))


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp; null stays null."""
    return F.date_format(col_(ts), "yyyy-MM")


def is_live(status: str | Column) -> Column:
    """An order is live when its status is set and not exactly canceled/unavailable."""
    s = col_(status)
    return s.isNotNull() & ~s.isin(*DEAD_STATUSES)


def order_gmv(status: str | Column, total_order_value: str | Column) -> Column:
    """GMV of an order: price plus freight of its items for live orders, else 0."""
    value = F.coalesce(col_(total_order_value), F.lit(0).cast("decimal(21,2)"))
    return (F.when(is_live(status), value)
            .otherwise(F.lit(0).cast("decimal(21,2)"))).cast("decimal(21,2)")


def late_delivery_flag(delivered: str | Column, estimated: str | Column) -> Column:
    """Null if undelivered; true if delivered strictly after the estimate; else false.

    A null estimate counts as on time.  Full timestamps are compared.
    """
    d, e = col_(delivered), col_(estimated)
    return (F.when(d.isNull(), F.lit(None).cast("boolean"))
            .when(d > e, F.lit(True))
            .otherwise(F.lit(False)))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    seconds = F.timestamp_diff("SECOND", col_(start), col_(end))
    return F.when(seconds.isNull(), F.lit(None).cast("bigint")).otherwise(
        (seconds / F.lit(86400)).cast("bigint"))


def rounded_ratio(numerator: str, denominator: str, scale: int = 4,
                  input_scale: int = 0, precision: int = 10) -> Column:
    """numerator / denominator, exact, rounded half away from zero to ``scale`` places.

    ``numerator`` and ``denominator`` are SQL expressions (usually column
    names) of exact numbers with at most ``input_scale`` decimals (counts have
    0, money 2).  Both are scaled to whole numbers and divided with integer
    division, so no digit is rounded twice (a plain decimal division rounds
    at its own scale first).  A zero or null denominator gives null.
    """
    factor = 10 ** input_scale
    unit = 10 ** scale
    n = f"CAST(({numerator}) * {factor} AS DECIMAL(38,0))"
    d = f"CAST(({denominator}) * {factor} AS DECIMAL(38,0))"
    q = f"((2 * {unit} * abs({n}) + abs({d})) div (2 * abs({d})))"
    signed = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END"
    return F.expr(
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) / {unit} AS DECIMAL({precision},{scale})) END")
