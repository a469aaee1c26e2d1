"""Tests for the market and series queries, using small tables with hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from quotemill.operators.lead_lag import compute_location_lead_lag
from quotemill.queries import baskets, markets, quality, series
from quotemill.workspace import pin
from tests.support import NAN, assert_rows, day, quote, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query against the given master quotes and any additional tables."""
    return lambda query, quotes, **tables: query(
        spark, write_tables(tmp_path, master_quotes=quotes, **tables)
    )


def january_date(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def month(offset: int) -> date:
    """Return the first day of the month that is `offset` months after January 2023."""
    return date(2023 + offset // 12, offset % 12 + 1, 1)


LEEK_QUOTES = [
    quote(on=january_date(n), average=price)
    for n, price in {1: 10.0, 3: 20.0, 4: NAN, 8: 15.0}.items()
]


def test_price_changes(run):
    changes = run(series.quote_price_changes, LEEK_QUOTES).select(
        "date", "previous_date", "price_ratio", "week_ratio"
    )
    jan_1 = january_date(1)
    jan_3 = january_date(3)
    jan_8 = january_date(8)
    assert_rows(
        changes,
        [
            (jan_1, None, None, None),
            (jan_3, jan_1, 2.0, None),
            (jan_8, jan_3, 0.75, 1.5),
        ],
    )


def test_moving_bands(run):
    assert_rows(
        run(series.moving_price_bands, LEEK_QUOTES).drop("name_original", "location"),
        [
            (january_date(1), 10.0, 1, 10.0, 10.0, 10.0, None),
            (january_date(3), 15.0, 2, 15.0, 10.0, 20.0, math.sqrt(50)),
            (january_date(8), 17.5, 3, 15.0, 10.0, 20.0, 5.0),
        ],
    )


def test_prices_are_forward_filled_for_up_to_seven_days(run):
    result_df = run(
        series.filled_daily_prices,
        [LEEK_QUOTES[0], quote(on=january_date(10), average=30.0)],
    )
    filled = [(january_date(1 + age), 10.0, age) for age in range(8)]
    assert_rows(
        result_df.select("date", "price", "age_days"),
        [*filled, (january_date(9), None, 8), (january_date(10), 30.0, 0)],
    )


def test_weekly_bars(run):
    bars = run(series.weekly_price_bars, LEEK_QUOTES).drop("name_original", "location")
    assert_rows(
        bars,
        [
            (january_date(1), 10.0, 20.0, 20.0, 10.0, 15.0, 2),
            (january_date(8), *[15.0] * 5, 1),
        ],
    )


def test_price_board(run):
    board = run(
        series.latest_price_board, [*LEEK_QUOTES, quote(on="2023-01-08", average=99.0)]
    )
    assert_rows(
        board,
        [
            (
                "Leek",
                "North",
                january_date(8),
                15.0,
                0,
                10.0,
                20.0,
                january_date(3),
                1 / 3,
            )
        ],
    )


def test_volatility_of_a_price_that_doubles_and_halves_every_four_days(run):
    alternating_quotes = [
        quote(on=january_date(1 + 4 * step), average=10.0 * (1 + step % 2))
        for step in range(11)
    ]
    volatility = math.log(2) / 2 * math.sqrt(10 / 9)
    assert_rows(
        run(series.return_volatility, alternating_quotes),
        [("Leek", "North", 2024, 10, volatility, 2.0)],
    )


def test_inflation_ignores_products_without_prior_year_price(run):
    prices = [
        (0, 10.0, "North"),
        (12, 20.0, "North"),
        (0, 5.0, "South"),
        (12, 40.0, "South"),
        (12, 999.0, "East"),
    ]
    inflation = run(
        markets.year_over_year_prices,
        [quote("Leek", month(offset), *rest) for offset, *rest in prices],
    )
    assert_rows(inflation, [("Leek", month(12), 2, 30.0, 7.5, 4.0)])


def test_top_movers(run):
    prices = {"Kale": 20.0, "Leek": 20.0, "Okra": 30.0, "Pea": 10.0, "Yam": 5.0}
    quotes = [quote(name, month(0)) for name in prices] + [
        quote(name, month(1), prices[name]) for name in prices
    ]
    assert_rows(
        run(markets.monthly_top_movers, quotes).select(
            "direction", "mover_rank", "name", "price_ratio"
        ),
        [
            ("up", 1, "Okra", 3.0),
            ("up", 2, "Kale", 2.0),
            ("up", 3, "Leek", 2.0),
            ("down", 1, "Yam", 0.5),
        ],
    )


def test_seasonal_adjustment_removes_annual_peak(run):
    quotes = [
        quote(on=month(offset), average=22.0 if offset % 12 == 6 else 10.0)
        for offset in range(19)
    ]
    july_df = (
        run(markets.seasonally_adjusted_prices, quotes)
        .filter("month(month_start) = 7")
        .drop("name")
    )
    assert_rows(
        july_df, [(month(6), 22.0, 11.0, 2.0, 11.0), (month(18), 22.0, None, 2.0, 11.0)]
    )


def test_price_shocks_detects_shortage_and_ignores_local_spike(run):
    def get_price(name: str, location: str, week: int) -> float:
        return (
            20.0
            if week in (8, 9) and (name == "Onion" or location == "North")
            else 10.0
        )

    quotes = [
        quote(
            name, january_date(1 + 7 * week), get_price(name, location, week), location
        )
        for name in ("Onion", "Leek")
        for location in ("North", "South", "East")
        for week in range(14)
    ]
    # The first week of the shock raises the second week's eight-week baseline by a factor of 2 ** (1 / 8).
    assert_rows(
        run(markets.price_shocks, quotes),
        [("Onion", "shortage", january_date(57), january_date(64), 3, 2 ** (15 / 16))],
    )


def test_price_gaps(run):
    quotes = [
        quote(average=price, location=location)
        for location, price in zip("ABCD", (30.0, 10.0, 20.0, 30.0))
    ]
    gaps = run(
        markets.location_price_gaps,
        [*quotes, quote(average=1.0, location="E", unit="piece")],
    )
    assert_rows(
        gaps, [("Leek", "kg", day("2024-03-01"), 4, "B", 10.0, "A", 30.0, 25.0, 3.0)]
    )


def test_premiums_keep_precision_with_extreme_price(run):
    quotes = [
        quote(average=price, location=location)
        for location, price in zip("ABC", (2.0**70, 10.0, 30.0))
    ]
    premiums = dict(
        run(markets.location_premiums, quotes).select("location", "premium").collect()
    )
    assert premiums == pytest.approx(
        {"A": 2**70 / 20, "B": 10 / 2**69, "C": 30 / 2**69}, rel=1e-9, abs=0
    )


@pytest.mark.parametrize("prepared", [lambda df: df, pin], ids=["in memory", "pinned"])
def test_lead_and_lag(quotes, prepared):
    def get_price(n: int) -> float:
        return 10.0 + n * n % 17

    rows = []
    for n in range(40):
        quote_date = january_date(n)
        rows += [
            quote("Leek", quote_date, get_price(n)),
            quote("Leek", quote_date, get_price(n - 2), "South"),
        ]
        rows += [
            quote("Kale", quote_date, 1e11 if n == 5 else get_price(n)),
            quote("Kale", quote_date, 20.1, "South"),
        ]
    north_df = compute_location_lead_lag(prepared(quotes(*rows))).filter(
        "location = 'North' AND lag_days = 2"
    )
    assert_rows(
        north_df.select("name", "pair_count", "correlation"),
        [("Leek", 38, 1.0), ("Kale", 38, None)],
    )


VOLATILE_QUOTES = [
    quote(name, month(offset), prices[offset % 2])
    for name, prices in {
        "Kale": (10.0, 20.0),
        "Leek": (1.0, 4.0),
        "Yam": (20.0, 10.0),
    }.items()
    for offset in range(13)
]


def test_correlations(run):
    expected = [
        ("Kale", "Leek", 12, 1.0),
        ("Kale", "Yam", 12, -1.0),
        ("Leek", "Yam", 12, -1.0),
    ]
    assert_rows(run(markets.commodity_correlations, VOLATILE_QUOTES), expected)


def test_comoving_groups(run):
    expected = [("Kale", 1, "Kale", 2), ("Leek", 1, "Kale", 2), ("Yam", 0, "Yam", 1)]
    assert_rows(run(markets.comoving_commodity_groups, VOLATILE_QUOTES), expected)


def test_outliers(run):
    quotes = [
        quote(on=january_date(n), average=float(price))
        for n, price in enumerate([*range(10, 19), 140], 1)
    ]
    assert_rows(
        run(quality.price_outliers, quotes),
        [("Leek", "North", january_date(10), 140.0, 14.5, 2.5)],
    )


def test_unit_conversion_takes_the_median_of_at_least_three_ratios(run):
    kg_quotes = [
        quote(on=month(offset), average=60.0, unit=" KG") for offset in range(4)
    ]
    piece_quotes = [
        quote("Leek", month(offset), price, "South", unit="piece")
        for offset, price in enumerate([10, 12, 60])
    ]
    bag_quote = quote("Leek", month(0), 5, "East", unit="bag")
    converted = run(
        quality.standard_unit_prices, [*kg_quotes, *piece_quotes, bag_quote]
    )
    assert_rows(
        converted.select("standard_unit", "factor", "standard_average"),
        [
            *[("kg", 1.0, 60.0)] * 4,
            ("kg", 5.0, 50.0),
            ("kg", 5.0, 60.0),
            ("kg", 5.0, 300.0),
            ("kg", None, None),
        ],
    )


def test_new_product_does_not_affect_index_in_its_first_month(run):
    prices = [
        ("Leek", 0, 10.0),
        ("Leek", 1, 20.0),
        ("Leek", 2, 20.0),
        ("Kale", 1, 500.0),
        ("Kale", 2, 2000.0),
    ]
    quotes = [quote(name, month(offset), price) for name, offset, price in prices]
    index = run(
        baskets.basket_price_index,
        quotes,
        basket_keywords=[{"basket": "greens", "keyword": "LE"}],
    )
    assert_rows(
        index.drop("basket", "month_start"),
        [(0, 1.0, 100.0), (1, 2.0, 200.0), (2, 2.0, 400.0)],
    )
