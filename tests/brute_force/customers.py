"""Reference implementations of the customer and cohort queries."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

from tests.brute_force import (
    most_common_key,
    distinct,
    group_by,
    format_month,
    non_null_values,
    safe_divide,
    total,
)


def _distinct_days(rows):
    return sorted(set(non_null_values(rows, "day")))


def _last_purchase_date(tables):
    return max(_distinct_days(rows)[-1] for rows in tables.customers.values())


def _spend_by_month(tables):
    """Yield each month in the active range, its and the prior month's spend, and past customers."""
    spend = defaultdict(dict)
    for (month, customer), rows in group_by(
        tables.sales, "month", "customer_id"
    ).items():
        spend[month][customer] = total(rows)
    seen = set()
    for month in range(min(spend), max(spend) + 1):
        yield format_month(month), spend[month], spend[month - 1], seen
        seen = seen | spend[month].keys()


def _group_by_cohort(tables):
    cohorts = defaultdict(list)
    for rows in tables.customers.values():
        cohorts[min(non_null_values(rows, "month"))] += rows
    return cohorts.items()


def rfm_scores(tables):
    as_of_date = _distinct_days(tables.sales)[-1]
    rfm_by_customer = {
        customer: (
            (_distinct_days(rows)[-1] - as_of_date).days,
            distinct(rows, "order_id"),
            total(rows),
        )
        for customer, rows in tables.customers.items()
    }
    for customer, rfm in rfm_by_customer.items():
        lower_counts = [
            sum(other[i] < rfm[i] for other in rfm_by_customer.values())
            for i in range(3)
        ]
        scores = [1 + 5 * count // len(rfm_by_customer) for count in lower_counts]
        yield customer, -rfm[0], *rfm[1:], *scores, "".join(map(str, scores))


def clv_pareto(tables):
    ranked = sorted(
        tables.customers.items(), key=lambda item: (-total(item[1]), item[0])
    )
    grand_total = total(row for _, rows in ranked for row in rows)
    cumulative_rows = []
    for index, (customer, rows) in enumerate(ranked):
        cumulative_rows += rows
        decile = 10 * index // len(ranked) + 1
        cumulative = total(cumulative_rows)
        yield customer, total(rows), index + 1, decile, cumulative, safe_divide(
            cumulative, grand_total
        )


def customer_growth_accounting(tables):
    for month, current, prior, seen in _spend_by_month(tables):
        current, prior = set(current), set(prior)
        yield month, *map(
            len,
            (
                current,
                current - seen,
                current & prior,
                current & seen - prior,
                prior - current,
            ),
        )


def revenue_bridge(tables):
    for month, current, prior, seen in _spend_by_month(tables):
        changes = [
            current[customer] - prior[customer]
            for customer in current
            if customer in prior
        ]
        components = (
            current.values(),
            (spend for customer, spend in current.items() if customer not in seen),
            (
                spend
                for customer, spend in current.items()
                if customer in seen - prior.keys()
            ),
            (change for change in changes if change > 0),
            (change for change in changes if change < 0),
            (-spend for customer, spend in prior.items() if customer not in current),
        )
        yield month, *(sum(component, 0.0) for component in components)


def repeat_purchase_gaps(tables):
    as_of_date = _last_purchase_date(tables)
    for customer, rows in tables.customers.items():
        if gaps := [
            (later - earlier).days for earlier, later in pairwise(_distinct_days(rows))
        ]:
            recency = (as_of_date - _distinct_days(rows)[-1]).days
            median_gap = float(statistics.median(gaps))
            yield customer, len(gaps) + 1, gaps[0], median_gap, max(
                gaps
            ), recency, recency > max(gaps)


def second_purchase_survival(tables):
    as_of_date = _last_purchase_date(tables)
    observations_by_year = defaultdict(list)
    for rows in tables.customers.values():
        first_day, *later_days = _distinct_days(rows)
        observations_by_year[first_day.year].append(
            (([*later_days, as_of_date][0] - first_day).days, bool(later_days))
        )
    for year, observations in observations_by_year.items():
        survival = 1.0
        for duration, events in sorted(
            Counter(duration for duration, observed in observations if observed).items()
        ):
            at_risk = sum(other >= duration for other, _ in observations)
            survival *= 1 - events / at_risk
            yield year, duration, at_risk, events, survival


def retention_by_entry_category(tables):
    as_of_date = _distinct_days(tables.sales)[-1]
    customers_by_category = defaultdict(list)
    for rows in tables.customers.values():
        first_day_sales = group_by(
            group_by(rows, "day")[_distinct_days(rows)[0]], "product_category"
        )
        if first_day_sales:
            customers_by_category[
                most_common_key(
                    {name: total(group) for name, group in first_day_sales.items()}
                )
            ].append(rows)
    for category, customers in customers_by_category.items():
        mature = [
            days
            for days in map(_distinct_days, customers)
            if (as_of_date - days[0]).days >= 90
        ]
        repeats = sum(
            len(days) > 1 and (days[1] - days[0]).days <= 90 for days in mature
        )
        avg_value = statistics.fmean(map(total, customers))
        yield category, len(customers), avg_value, len(mature), repeats, safe_divide(
            repeats, len(mature)
        )


def customer_region_history(tables):
    for customer, rows in tables.customers.items():
        rows_by_day = group_by([row for row in rows if row.region is not None], "day")
        regions = {
            day: most_common_key(Counter(non_null_values(rows_by_day[day], "region")))
            for day in sorted(rows_by_day)
        }
        periods = [
            (region, list(days)) for region, days in groupby(regions, regions.get)
        ]
        end_dates = [days[0] for _, days in periods[1:]] + [None]
        for version, ((region, days), end_date) in enumerate(
            zip(periods, end_dates), start=1
        ):
            yield customer, version, region, days[0], end_date, len(days)


def retention_triangle(tables):
    last_month = max(
        month for month, _ in group_by(tables.sales, "month", "customer_id")
    )
    for cohort, rows in _group_by_cohort(tables):
        cohort_size, rows_by_month = distinct(rows, "customer_id"), group_by(
            rows, "month"
        )
        retention_rates = [
            (
                distinct(rows_by_month.get(month, []), "customer_id") / cohort_size
                if month <= last_month
                else None
            )
            for month in range(cohort + 1, cohort + 13)
        ]
        yield format_month(cohort), cohort_size, *retention_rates


def cohort_value_curve(tables):
    for cohort, rows in _group_by_cohort(tables):
        cohort_size = distinct(rows, "customer_id")
        for month in range(cohort, max(non_null_values(tables.sales, "month")) + 1):
            revenue = total(row for row in rows if row.month == month)
            cumulative = total(row for row in rows if row.month <= month)
            yield format_month(
                cohort
            ), month - cohort, cohort_size, revenue, cumulative, cumulative / cohort_size
