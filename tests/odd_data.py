"""A small synthetic quote table covering edge cases that are rare in real data."""

import random
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from quintal import schema
from tests.support import day, make_df, price_overrides, quotes

_MARKETS = [
    ("Goa", "North", "Mapusa"),
    ("Goa", "North", 'Yard "B", with a name of more than 25 letters'),
    ("Goa", "North", "हाट"),
    ("Goa", "South", "Mapusa"),
    ("goa", "North", "Zuari"),
    ("Odisha", "Puri", "Ārā\r\nGate"),
]
_SLICERS = [
    {},
    {"commodities": [], "states": ["Goa", "Goa", None]},
    {"commodities": [None]},
    {"commodities": ["Rice", None, "Rice", "onion"], "seasons": ["Rabi", "Monsoon"]},
    {"varieties": ["Red", None], "grades": ["Select"], "date_to": day(45)},
    {"date_from": day(50), "date_to": day(10)},
    {"date_from": day(366), "seasons": ["Rabi"]},
]


def write_edge_case_tables(spark: SparkSession, data_dir: str) -> None:
    """Write ``price_records``, ``report_slicers`` and ``state_shapes`` to ``data_dir``."""
    slicers = [{"slicer_id": n, **row} for n, row in enumerate(_SLICERS)]
    state_names = ["Goa", "Goa", "GOA", "Orissa", None]
    shapes = [{"feature_id": n, "st_nm": name} for n, name in enumerate(state_names)]
    for name, df in {
        "price_records": quotes(spark, _make_quotes()),
        "report_slicers": make_df(spark, slicers, schema.REPORT_SLICERS),
        "state_shapes": make_df(spark, shapes, schema.STATE_SHAPES),
    }.items():
        df.repartition(3).write.parquet(f"{data_dir}/{name}.parquet")


def _make_quotes() -> list[dict]:
    rng = random.Random(11)
    # Include a leap day and a long gap, and end on the last day of the following February.
    day_offsets = [*range(75), *range(200, 215), *range(395, 425)]

    def make_random_quote() -> dict:
        price = round(rng.uniform(900, 1_500) * rng.choice([1] * 30 + [0.01, 2, 10]), 2)
        return dict(
            zip(("state", "district", "market"), rng.choice(_MARKETS), strict=True)
        ) | {
            "commodity": rng.choice(["Onion", "Onion", "Rice"]),
            "variety": rng.choice(["Red", "Unknown", " padded ", None]),
            "grade": rng.choice(["Select", None]),
            "arrival_date": day(rng.choice(day_offsets)),
            "min_price": rng.choice([None, 950.0, price]),
            "max_price": rng.choice([None, 1_400.0, price]),
            "modal_price": price,
        }

    rows = [make_random_quote() for _ in range(900)]
    rows += price_overrides([1_200.1] * 450, arrival_date=day(59))
    rows += price_overrides(
        [77], commodity="Tea", min_price=None, max_price=None, arrival_date=day(424)
    )
    for state, offset in (("Goa", 3), ("Odisha", 100), ("Zed", -800)):
        rows += price_overrides(
            [64] * 30, commodity="Wheat", state=state, arrival_date=day(offset)
        )
    for row in rows:
        load_delay = timedelta(
            days=rng.choice([0, 1, 1, 1, 3, 40]), hours=rng.choice([6, 23])
        )
        row["loaded_at"] = (
            datetime.combine(row["arrival_date"], datetime.min.time()) + load_delay
        )
    return rows
