"""Synthetic source data for tests, where almost every row has an invalid or edge-case value.

Values are sampled from short lists, so ties, duplicates and all-null groups are common. The first
value of each list is a hot key that appears in more than a third of the rows.
"""

import json
import math
import random
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from rxforge.sources import datasets
from rxforge.sources.datasets import Dataset

# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
PILL = "\N{PILL}"

TEXTS = [
    "Plain",
    "",
    " padded ",
    'a "quoted", comma',
    "two\nlines",
    "carriage\r\nreturn\r",
    "back\\slash\\",
    '"',
    "# no comment",
    "null",
    "Zoë Müller",
    PILL,
    None,
]
DRUGS = [
    "Alvora",
    "ALVORA",
    "Alvora ",
    "Brexin",
    "Cedrol",
    "Éclan",
    "",
    WIDE_LETTER,
    PILL,
]
TERRITORIES = ["T1", "T2", "T3", "T4", "t4", "", PILL]
HCPS = [f"H{number}" for number in range(40)] + ["", "h1", WIDE_LETTER, PILL]
REPS = [f"R{number}" for number in range(12)] + ["", WIDE_LETTER, PILL]
BAD_DATES = [
    None,
    "",
    "pending",
    "2024-02-30",
    "31/31/2024",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05T10:00",
    "2024",
    "0000-01-01",
]
PRICES = ["10.00", "0.00", "-3.50", "0.01", "1.01", "12.25", "2500.75", None]
AMOUNTS = [
    "100.00",
    "0.00",
    "-40.00",
    "0.50",
    "90.00",
    "150.00",
    "3333.33",
    "987654.32",
    None,
]
COUNTS = [4, 0, -3, 1, 8, 25, 160, 999, None]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: Sequence) -> object:
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def day(self) -> str | None:
        if self.random.random() < 0.12:
            return self.random.choice(BAD_DATES)
        boundary_dates = [
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2025, 12, 31),
            date(2026, 1, 1),
        ]
        random_date = date(2023, 11, 1) + timedelta(self.random.randrange(820))
        return str(
            self.random.choice(boundary_dates)
            if self.random.random() < 0.1
            else random_date
        )

    def numbered(self, count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        """Generate rows with unique, non-contiguous sequence numbers, in random order."""
        return [
            (seq_no, *make_row())
            for seq_no in self.random.sample(range(3 * count), count)
        ]

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        """Add exact duplicates, duplicates with new IDs, and one heavily duplicated row."""
        exact_duplicates = self.random.sample(rows, len(rows) // 10)
        rekeyed_duplicates = [
            (-row[0] - 1, *row[1:]) for row in self.random.sample(rows, 20)
        ]
        all_rows = (
            rows + exact_duplicates + rekeyed_duplicates + rows[:1] * (len(rows) // 2)
        )
        self.random.shuffle(all_rows)
        return all_rows

    def sale(self) -> tuple:
        choices = (
            [*DRUGS, None],
            [*TERRITORIES, "T-unknown", None],
            COUNTS,
            PRICES,
            AMOUNTS,
        )
        return self.day(), *map(self.pick, choices)

    def prescription(self) -> tuple:
        return (
            self.pick([f"RX{number}" for number in range(900)]),
            self.pick([*HCPS[:-5], "H-unknown", *HCPS[-4:], None]),
            self.pick([*DRUGS, "Neversold", None]),
            self.pick(["Cardiac", "Pain", "", None]),
            self.day(),
            *map(self.pick, (COUNTS, PRICES, AMOUNTS)),
        )

    def activity(self) -> tuple:
        return (
            self.pick([*REPS, None]),
            self.pick(["Ann Lee", "ann lee", None]),
            self.pick([*TERRITORIES, "T-unknown", None]),
            self.pick([*HCPS[:30], "H-unknown", None]),
            self.pick(
                ["Visit", "visit", "Phone Call", "Sample Drop", "Virtual Meeting", None]
            ),
            self.day(),
            self.pick(COUNTS),
            self.pick(COUNTS),
            self.pick(["Positive", "Positive ", "Follow-up Required", "Refused", None]),
        )

    def hcp(self) -> tuple:
        specialties = ["Cardiology", "cardiology", "Oncology", "", None]
        tiers = ["Tier 1", "Tier 2", "Tier 3", None]
        locations = (
            TEXTS,
            TEXTS,
            ["NY", "CA", None],
            [*TERRITORIES, "T-unknown", None],
        )
        registration_ids = [None, *range(10**9, 10**9 + 60)]
        choices = (
            HCPS,
            TEXTS,
            TEXTS,
            specialties,
            tiers,
            COUNTS,
            *locations,
            registration_ids,
        )
        return tuple(map(self.pick, choices))

    def territory(self) -> tuple:
        regions = ["North", "South", "", None]
        choices = (
            [*TERRITORIES, "T-idle"],
            TEXTS,
            regions,
            TEXTS,
            COUNTS,
            COUNTS,
            AMOUNTS,
        )
        return tuple(map(self.pick, choices))

    def campaign(self, number: int) -> tuple:
        dimensions = (
            TEXTS,
            [*DRUGS, "Neversold", None],
            ["Email", "email", "Congress", "", None],
        )
        metrics = (AMOUNTS, COUNTS, COUNTS, COUNTS, COUNTS, AMOUNTS, AMOUNTS)
        dates = self.day(), self.day()
        return (
            f"C{number}",
            *map(self.pick, dimensions),
            *dates,
            *map(self.pick, metrics),
        )

    def catalog_entry(self) -> tuple:
        return self.pick([*DRUGS[:5], "Neversold"]), *(
            self.pick(TEXTS) for _ in range(5)
        )

    def registry_page(self) -> tuple:
        def sample_fields(**fields: object) -> dict:
            return {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.85
            }

        def make_texts() -> list:
            return [self.pick(TEXTS) for _ in range(self.random.randrange(3))]

        def make_product() -> dict:
            brand = self.pick([*DRUGS, *(f"New{number}" for number in range(30)), None])
            route = self.random.choice([self.pick(TEXTS), make_texts()])
            return sample_fields(
                brand_name=brand, dosage_form=self.pick(TEXTS), route=route
            )

        def make_result() -> dict:
            openfda = sample_fields(
                generic_name=make_texts(),
                manufacturer_name=make_texts(),
                pharm_class_epc=make_texts(),
            )
            products = [make_product() for _ in range(self.random.randrange(4))]
            return sample_fields(openfda=openfda, products=products)

        body = json.dumps(
            {"meta": {"skip": 0}, "results": [make_result() for _ in range(4)]}
        )
        invalid_bodies = [
            None,
            "",
            body[:-9],
            body + "}",
            f"[{body}]",
            "<html></html>",
            '{"error": {}}',
        ]
        return (
            body if self.random.random() < 0.6 else self.random.choice(invalid_bodies),
        )

    def sales_file(self) -> tuple:
        column_values = {
            ("sale_date", "datum", "Date"): [
                "2024-03-05",
                "2025-07-31",
                "2022-01-09",
                "3/5/2024",
            ],
            ("drug_name", "product", "Drug"): [
                "Alvora",
                '"Brexin"',
                '"A ""B"", C"',
                '""',
                " x",
            ],
            ("territory_id", "region", "Territory"): ["T1", "T2", "T-unknown", ""],
            ("units_sold", "quantity", "qty"): [
                "8",
                "0",
                "-2",
                "007",
                "1.0",
                "+1",
                "2147483648",
            ],
            ("unit_price", "Price"): [
                "2.50",
                "3",
                "1.005",
                "1e2",
                "123456789.00",
                ".5",
                "",
            ],
            ("revenue", "amount", "Sales"): [
                "1.00",
                "-9.9",
                '"1,250"',
                "unknown",
                "999999999.99",
            ],
            ("note", "date"): ["fine", '"unclosed', 'stray"quote', "a,b", "2024-12-24"],
        }
        columns = self.random.sample(
            list(column_values), self.random.randint(4, len(column_values))
        )
        lines = [",".join(self.random.choice(aliases) for aliases in columns)]
        for _ in range(self.random.randrange(12)):
            record = ",".join(self.pick(column_values[aliases]) for aliases in columns)
            lines += self.random.choice(
                [[record], [record], [record, record], [""], [record[:3]]]
            )
        content = self.random.choice(["\n", "\r\n"]).join(lines) + self.random.choice(
            ["", "\n"]
        )
        return "sales.csv", (
            content if self.random.random() < 0.9 else self.pick([None, ""])
        )

    def outlet_report(self, dates: Sequence[str | None]) -> tuple:
        units = [12.5, 0.0, -1.25, 3.0, 480.75, math.nan, None]
        return (
            self.pick([1, 2, 3]),
            self.pick(dates),
            *(self.pick(units) for _ in range(8)),
        )


def sources(seed: int = 7) -> list[tuple[Dataset, list[tuple]]]:
    """Return each source dataset paired with its generated rows."""
    generator = _RowGenerator(seed)
    month_ends = [str(date(2024, month, 1) - timedelta(1)) for month in range(1, 13)]
    sundays = [date(2024, 12, 1) + timedelta(weeks=week) for week in range(16)]
    week_dates = [f"{day.month}/{day.day}/{day.year}" for day in sundays]
    edge_case_dates = [
        "01/05/2025",
        "2/30/2025",
        "1/5/25",
        "1/5/2025 ",
        "2025-01-05",
        None,
    ]
    monthly = [
        generator.outlet_report([*month_ends, "2024-03-15", *BAD_DATES[:5]])
        for _ in range(60)
    ]
    weekly = [generator.outlet_report(week_dates + edge_case_dates) for _ in range(90)]
    return [
        (
            datasets.RAW_SALES,
            generator.with_repeats(generator.numbered(700, generator.sale)),
        ),
        (datasets.RAW_PRESCRIPTIONS, generator.numbered(900, generator.prescription)),
        (
            datasets.RAW_ACTIVITIES,
            generator.with_repeats(generator.numbered(400, generator.activity)),
        ),
        (datasets.RAW_HCPS, generator.numbered(160, generator.hcp)),
        (datasets.RAW_TERRITORIES, generator.numbered(40, generator.territory)),
        (datasets.RAW_CAMPAIGNS, [generator.campaign(number) for number in range(150)]),
        (datasets.DRUG_REFERENCE, generator.numbered(20, generator.catalog_entry)),
        (datasets.REGISTRY_PAGES, generator.numbered(40, generator.registry_page)),
        (datasets.DISTRIBUTOR_FILES, generator.numbered(120, generator.sales_file)),
        (datasets.OUTLET_MONTHLY_UNITS, monthly + monthly[:9]),
        (datasets.OUTLET_WEEKLY_UNITS, weekly + weekly[:9]),
    ]
