"""Generate random input tables with ties, nulls, duplicates and boundary values.

All data, including the corrupted text, is synthetic. Values are drawn from small pools to force
collisions, and the data is skewed: one account and one location hold about a third of the rows.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

from starkeep.model import (
    CUSTOMER,
    LOCATION,
    MEASURES,
    SCHEMAS,
    SERVICE,
    SOURCE,
    MODIFIED_AT,
)
from tests.support.tables import to_landing_row, as_source, make_record

_WATERMARKS = [
    ("churn_staging", datetime(2024, 8, 31, 12)),
    ("churn_staging", datetime(2024, 2, 1)),
    ("dim_location", datetime(2024, 5, 1)),
    ("dim_customer", datetime(2024, 3, 10, 2, 30)),
    ("dim_service", None),
    ("fact_churn", datetime(2024, 2, 1)),
    ("Fact_Churn", datetime(2030, 1, 1)),
    ("retired", None),
]
_BOUNDARIES = [
    *(timestamp for _, timestamp in _WATERMARKS[:4]),
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 9, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 1),
    datetime(2025, 1, 1),
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "#1",
    'said "no", twice',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "gap\n\nbetween",
    "lone\rreturn",
    "ends\r",
    "\ttab",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "～",
    "\U0001f4f5",
    "\U0001f4f5" * 50,
    "x" * 51,
    "long " * 1500,
]
_INVALID_NUMBERS = [
    "",
    "  ",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.50",
    "1d",
    "0x1F",
    "1e999",
    "7\n",
    "\t7",
]
_EDGE_CASE_NUMBERS = [
    " 7 ",
    "+7",
    "-0",
    "7.0",
    "7.00",
    "7.",
    ".5",
    "1E2",
    "007",
    f"{2**63}",
    f"-{2**63}",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    " ",
    "NaT",
    "2024-09-31 10:00:00",
    "2024-09-30 24:00:00",
    "2024-09-30 23:59:60",
    "2024-09-30T10:00:00",
    "2024-09-30 10:00:00.1234567",
    "2024-9-3 10:00:00",
    "2024-09-30",
    " 2024-09-30 10:00:00.5 ",
    "2024-02-29 10:00:00.120",
]
# (latitude, longitude) pairs: nearby points, the antimeridian, a pole, signed zeros and invalid values.
_COORDINATES = [
    *((31 + step * 0.06, -44 + step * 0.03) for step in range(12)),
    (10.0, 179.99),
    (10.0, -179.99),
    (10.0, 180.0),
    (89.99, 0.0),
    (89.99, 180.0),
    (90.0, -45.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (371.0, -44.0),
    (math.nan, -44.0),
    (None, -44.0),
    (None, None),
]


class _RowGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.12):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def stamp(self):
        base_time = datetime(2024, 1, 1, 8) + timedelta(days=self.randrange(0, 365, 5))
        near_boundary = self.choice(_BOUNDARIES) + timedelta(
            microseconds=self.randrange(2)
        )
        later_that_day = base_time + timedelta(hours=self.randrange(9))
        return self.mostly([base_time, later_that_day], [near_boundary], 0.2)

    def place(self):
        latitude, longitude = self.choice(_COORDINATES)
        return {
            "country": self.mostly(["North", "South"], [None, ""]),
            "state": self.mostly(["East", "West"], [None, "east"]),
            "city": self.mostly(
                ["Ash", "Birch", "Cedar"], [None, *EDGE_CASE_STRINGS], 0.3
            ),
            "zip_code": self.mostly(range(100, 160), [None, None, 2**31], 0.3),
            "latitude": latitude,
            "longitude": longitude,
        }

    def account(self):
        columns = (
            *CUSTOMER.attributes,
            *SERVICE.attributes,
            "paperlessbilling",
            "paymentmethod",
        )
        edge_cases = [None, "", "yes", "～", "\U0001f4f5", "x" * 51]
        return {name: self.mostly(["Yes", "No"], edge_cases) for name in columns} | {
            "contract": self.mostly(["Monthly", "Yearly"], [None, "", "monthly"])
        }

    def measures(self):
        edge_case_amounts = [None, math.nan, math.inf, -math.inf, -5.25, 0.0]
        return {
            "count": self.mostly([1], [None, 2]),
            "tenure": self.mostly(range(8), [None, -1, 999]),
            "monthlycharges": self.mostly([19.95, 45.1, 70.3, 99.0], edge_case_amounts),
            "totalcharges": self.mostly(
                [0.1 + 0.2, 1e-7, 1200.5, 8e3], edge_case_amounts
            ),
            "churn_label": self.mostly(["Yes", "No"], [None, "yes"]),
            "churn_value": self.mostly([0, 0, 1], [None, 9, -1]),
            "churn_score": self.mostly([10, 59, 60, 61, 100], [None, -1, 255, 2**40]),
            "cltv": self.mostly([1000, 2000, 6000], [None, -7, 2**31, 2**53 + 1]),
            "churn_reason": self.mostly(
                [None, "Price", "price ", "Moved"], EDGE_CASE_STRINGS, 0.4
            ),
        }

    def records(self, count):
        locations = [self.place() for _ in range(45)]
        customer_ids = [f"C-{i}" for i in range(120)] + [
            None,
            None,
            "",
            " ",
            "c-1",
            " C-1",
            "é-2",
        ]
        accounts = {}
        for _ in range(count):
            customer_id = self.mostly(customer_ids, ["POOL-7"], 1 / 3)
            account = accounts.setdefault(customer_id, self.account())
            account |= self.sample(
                sorted(self.account().items(), key=str), self.randrange(4)
            )
            location = self.mostly(locations, locations[:1], 1 / 3)
            record = make_record(
                customer_id, None, **account, **location, **self.measures()
            )
            yield from [record | {MODIFIED_AT: self.stamp()}] * self.mostly([1], [2, 3])

    def landed(self, record):
        row = to_landing_row(
            record, f"2024{self.randrange(8, 11):02d}0{self.randrange(1, 4)}000000"
        )
        if self.random() < 0.3:
            column = self.choice(
                ["count", "zip_code", "cltv", "latitude", "total_charges"]
            )
            row[column] = self.choice(_INVALID_NUMBERS + _EDGE_CASE_NUMBERS)
        row[MODIFIED_AT] = self.mostly([row[MODIFIED_AT]], _EDGE_CASE_TIMESTAMPS)
        return row

    def csv_text(self, rows):
        columns = list(SCHEMAS[SOURCE])
        if self.random() < 0.3:
            self.shuffle(columns)
        columns = self.mostly(
            [columns], [columns[2:], [*columns, "b.c", "a`", "city", "b.c"]], 0.4
        )
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(self.choice(["", "\N{BOM}", line_ending]))
        writer.writerow(
            self.choice([name, f" {name.replace('_', ' ').title()}"])
            for name in columns
        )
        for row in rows:
            remaining_values = dict(row)
            fields = [remaining_values.pop(name, "7") for name in columns]
            writer.writerow(
                self.mostly([fields], [fields[:-1], [*fields, ""], [" "], []])
            )
        return self.choice(
            [buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)]
        )

    def version(self, record):
        start = date(2023, 12, 31) + timedelta(days=self.randrange(0, 240, 30))
        end = self.choice(
            [date.max, start + timedelta(days=self.randrange(-30, 120, 30))]
        )
        is_current = self.mostly([end == date.max], [True, False])
        return record | {
            "effectivedate": start,
            "enddate": end,
            "iscurrent": is_current,
        }

    def keyed(self, key_column, rows):
        surrogate_keys = self.sample(range(1, 3 * len(rows)), len(rows))
        return [row | {key_column: key} for row, key in zip(rows, surrogate_keys)]


def generate_edge_case_tables(seed, num_records=900):
    """Generate rows for every input table, keyed by table name."""
    rng = _RowGenerator(seed)
    records = list(rng.records(num_records))
    landing_rows = [
        rng.landed(row) for row in records for _ in range(rng.mostly([1], [2]))
    ]
    csv_texts = [
        rng.csv_text(rng.sample(landing_rows, rng.choice([0, 3, 40])))
        for _ in range(20)
    ]
    files = {
        f"landing/2024110{i % 3}000000/part {i}.csv": text
        for i, text in enumerate(csv_texts)
    }
    files |= {"loose.csv": max(csv_texts, key=len), "a/_b.csv": "", "c/d": "\n"}

    dimensions = {
        CUSTOMER.table: rng.keyed(
            CUSTOMER.key, [*map(rng.version, rng.sample(records, 400))]
        ),
        LOCATION.table: rng.keyed(LOCATION.key, rng.sample(records, 120)),
        SERVICE.table: rng.keyed(SERVICE.key, rng.sample(records, 600)),
    }
    facts = [
        {name: row[name] for name in MEASURES}
        | {
            dim.key: rng.mostly(
                [rng.choice(dimensions[dim.table])[dim.key]], [None, -1, 10**6]
            )
            for dim in (CUSTOMER, LOCATION, SERVICE)
        }
        for row in records
    ]
    return dimensions | {
        "fact_churn": rng.keyed("churn_key", facts),
        "churn_source": [
            as_source(
                rng.mostly([row], [row | {MODIFIED_AT: None}, row | {"cltv": 1}], 0.04)
            )
            for row in records
            if not str(row["customerid"]).endswith("9")
        ],
        "churn_staging": [
            row
            for row in records
            if rng.random() < (0.9 if row[MODIFIED_AT].month < 9 else 0.1)
        ],
        "churn_landing": landing_rows,
        "landing_files": [
            {"file_path": path, "written_at": datetime(2024, 11, 1), "csv_text": text}
            for path, text in files.items()
        ],
        "control_table": [
            {"table_name": name, "last_load_timestamp": timestamp}
            for name, timestamp in _WATERMARKS
        ],
    }
