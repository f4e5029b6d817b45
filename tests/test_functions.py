"""Edge-case tests for the shared SQL expressions."""

from datetime import date

import pytest

from girolake.functions import (
    date_key,
    literal,
    minutes_between,
    period_start,
    ratio,
    strip,
    utc_day,
)


def instant(text: str) -> str:
    return f"TIMESTAMP '{text}Z'"


@pytest.mark.parametrize(
    ("expression", "value"),
    [
        (
            literal("it's \\ ${spark.master} \\n 100%"),
            "it's \\ ${spark.master} \\n 100%",
        ),
        (strip(literal("\u00a0\t COSTA RICA\u3000\n")), "COSTA RICA"),
        (utc_day(instant("1969-12-31 23:59:59.999999")), date(1969, 12, 31)),
        (utc_day(instant("2026-03-09 00:00:00")), date(2026, 3, 9)),
        (period_start(literal(date(2026, 1, 4)), "week"), date(2025, 12, 29)),
        (date_key(literal(date(2026, 1, 4))), 20260104),
        (
            minutes_between(
                instant("2026-03-08 09:00:00"), instant("2026-03-08 11:01:59")
            ),
            121,
        ),
        (
            minutes_between(
                instant("2026-03-08 09:01:59"), instant("2026-03-08 09:00:00")
            ),
            -1,
        ),
        (ratio("1", "0.00"), None),
        (ratio("CAST(1 AS DECIMAL(38, 2))", "CAST(3 AS DECIMAL(38, 2))"), 1 / 3),
    ],
)
def test_expression(spark, expression, value):
    assert spark.range(1).selectExpr(expression).first()[0] == value


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("day", "fortnight")
