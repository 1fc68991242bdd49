"""Run-date arithmetic on 'yyyy-MM-dd' text parameters (never the wall clock)."""

from __future__ import annotations

import datetime as _dt


def parse(day: str) -> _dt.date:
    return _dt.date.fromisoformat(day)


def shift(day: str, days: int) -> str:
    return (parse(day) + _dt.timedelta(days=days)).isoformat()


def event_date(run_date: str, lag_days: int = 2) -> str:
    """E = D − lag days: the day whose events are complete on run date D."""
    return shift(run_date, -lag_days)


def month(day: str) -> str:
    """'yyyy-MM' of a day."""
    return day[:7]


def month_start(day: str) -> str:
    return day[:7] + "-01"


def add_months(month_first: str, n: int) -> str:
    d = parse(month_first)
    m = d.month - 1 + n
    return _dt.date(d.year + m // 12, m % 12 + 1, 1).isoformat()


def previous_month_start(day: str) -> str:
    """First day of the month before ``day``'s month."""
    return add_months(month_start(day), -1)


def month_end(day: str) -> str:
    return shift(add_months(month_start(day), 1), -1)


def days(first: str, last: str) -> list[str]:
    a, b = parse(first), parse(last)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def months(first_month: str, last_month: str) -> list[str]:
    """'yyyy-MM' months from first to last inclusive."""
    out, cur = [], first_month + "-01"
    while cur[:7] <= last_month:
        out.append(cur[:7])
        cur = add_months(cur, 1)
    return out
