"""Small synthetic registers for tests. They contain no real vehicles, people or fines.

The miniature register is a fixed dataset with manually calculated expected results. The edge-case
register is randomly generated and includes malformed text.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from decantry.plans.load.lookups import STANDARD_LOOKUPS
from decantry.plans.schemas import (
    CODE_LOOKUP,
    DELIVERY_LINES,
    FILE_NAMES,
    FLAT_FINES,
    FLAT_OFFENCES,
    FLAT_PAYMENTS,
    FLAT_VEHICLES,
    POWERTRAIN_TYPE,
    SOURCE_FINES,
    SOURCE_VEHICLES,
    VEHICLE_CORRECTIONS,
    VEHICLE_TYPE_MAP,
    VIN_POWERTRAIN_RULE,
)
from decantry.spec import Field, TableSpec

ORDERS = TableSpec(
    "orders",
    (
        Field("o_orderkey", "bigint"),
        Field("o_custkey", "bigint"),
        Field("o_orderstatus"),
    ),
    key=("o_orderkey",),
)
LINEITEM = TableSpec(
    "lineitem", (Field("l_orderkey", "bigint"), Field("l_linenumber", "int")), key=()
)
CUSTOMER = TableSpec("customer", (Field("c_custkey", "bigint"),), key=("c_custkey",))


def at(minute: int) -> datetime:
    return datetime(2026, 7, 1, tzinfo=UTC) + timedelta(minutes=minute)


def build_lookup_tables() -> dict[TableSpec, list]:
    """Return the standard lookup tables in the register's storage layout."""
    tables = {spec: list(rows) for spec, rows in STANDARD_LOOKUPS.items()}
    tables[CODE_LOOKUP] += [("POWERTRAIN", *row) for row in tables.pop(POWERTRAIN_TYPE)]
    return tables


# Expected counts for the eleven checks after loading the miniature register.
MINIATURE_EXPECTED_COUNTS = [4, 8, 9, 3, 4, 1, 7, 10, 4, 5, 3]


def miniature() -> dict[TableSpec, list]:
    """Build a clean register, in nested and flat form, small enough to verify manually."""
    vehicles = [
        (
            201,
            "123ABC",
            "P1",
            "SKODA",
            "A",
            "RED",
            2019,
            "SKOZZ1JZW00000201",
            "SEDAN",
            "plug-in",
        ),
        (
            202,
            "456DEF",
            "P2",
            "FORD",
            "B",
            "BLUE",
            2020,
            "FORZH1JZW00000202",
            "HATCH",
            "petrol",
        ),
        (
            203,
            "789GHI",
            "P3",
            "VOLVO",
            "C",
            "GREY",
            2018,
            "VOLZZ1JZW00000203",
            "ESTATE",
            "N/A",
        ),
        (
            204,
            "321XYZ",
            "P4",
            "LADA",
            "D",
            "TAN",
            1988,
            "LADZZ1JZW00000204",
            "X-OLD",
            "BENZIN",
        ),
        (
            205,
            "90000201",
            "P1",
            "SKODA",
            "A",
            "RED",
            2019,
            "SKOZZ1JZW000002011",
            "SEDAN",
            "EV",
        ),
        (
            206,
            "90000202",
            "P1",
            "SKODA",
            "A",
            "RED",
            2019,
            "SKOZZ1JZW000002012",
            "SEDAN",
            None,
        ),
        (
            207,
            "90000203",
            "P3",
            "VOLVO",
            "C",
            "GREY",
            2018,
            "VOLZZ1JZW000002031",
            "ESTATE",
            None,
        ),
        (
            208,
            "90000204",
            "P3",
            "VOLVO",
            "C",
            "GREY",
            2018,
            "VOLZZ1JZW000002032",
            "ESTATE",
            None,
        ),
        (
            209,
            "90000205",
            "P3",
            "VOLVO",
            "C",
            "GREY",
            2018,
            "VOLZZ1JZW000002033",
            "ESTATE",
            None,
        ),
    ]
    fines = [
        (301, "123ABC", 25, "P", ["SPD1"], [(25, "CA")]),
        (302, "456DEF", 40, "I", ["SPD2", "MOBP"], []),
        (303, "789GHI", 55, "P", ["RLGT"], [(30, "CC"), (25, "BT")]),
        (304, "321XYZ", 70, "C", ["PARK"], []),
        (305, "90000202", 85, "A", ["SBLT", "MOBP", "SPD1"], []),
        (306, "90000205", 100, "I", ["SPD1"], []),
        (307, "FGN00001", 115, "P", ["SPD2"], [(115, "BT")]),
    ]
    tables = {
        spec: [] for spec in (SOURCE_FINES, FLAT_FINES, FLAT_OFFENCES, FLAT_PAYMENTS)
    }
    for isn, plate, amount, status, codes, instalments in fines:
        head = (isn, f"F{isn:09d}", plate)
        tail = ("Quay, north", Decimal(amount), status, "P1")
        payments = [
            (20240302, Decimal(paid_amount), method)
            for paid_amount, method in instalments
        ]
        tables[SOURCE_FINES].append((*head, 20240229, *tail, codes, payments))
        tables[FLAT_FINES].append((*head, "20240229", *tail))
        tables[FLAT_OFFENCES] += [(isn, i, code) for i, code in enumerate(codes, 1)]
        tables[FLAT_PAYMENTS] += [
            (isn, i, "20240302", *p[1:]) for i, p in enumerate(payments, 1)
        ]
    tables[SOURCE_VEHICLES] = [
        (
            isn,
            plate,
            None,
            owner,
            tuple(details),
            year,
            None,
            None,
            None,
            None,
            vin,
            veh_type,
            fuel,
        )
        for isn, plate, owner, *details, year, vin, veh_type, fuel in vehicles
    ]
    tables[VEHICLE_CORRECTIONS] = [
        (1, at(1), "DELETE", 207),
        (2, at(2), "DELETE", 204),
        (
            3,
            at(3),
            "STORE",
            210,
            "FGN00001",
            "P5",
            "BMW",
            "E",
            "RED",
            2022,
            "BMWZZ1JIW00000210",
        ),
        (4, at(4), "DELETE", 201),
    ]
    return {**tables, FLAT_VEHICLES: vehicles, **build_lookup_tables()}


TEXTS = [
    None,
    "",
    "  ",
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    "nul,\x00\\",
    "two\nlines",
]
TEXTS += ["\ttab\t", "cr\r\nlf", "NULL", "ÄÖÜ" * 6, "𝔘𝔫", "long " * 900]
TEXTS += ["no\xa0break\xa0", "(blank)"]
FUELS = [
    None,
    " ",
    "Plug-in hybrid",
    "e.v.",
    "BEV",
    "diesel",
    "the van",
    "Benzin ß",
    "(blank)",
]
FUELS += ["électrique", "ELEC", "hyb/petrol", "gasoline 95", "EV 400V"]
BASE_VINS = [
    f"{prefix}{n:08d}" for n, prefix in enumerate(["FORZE1JZW", "BMWZZ1JXW"] * 4)
]
BASE_VINS += ["0" * 17, "forze1jzw00000001", "KE.\\_%JZW00000001", "KEXZZ1JZW0000 001"]
BASE_VINS += ["𝔘" * 17, "Ａ" * 17, "LINE\nBREAK0000001", "ZZZZZZZZZZZZZZZZ9"]
PLATES = [
    None,
    "",
    "NOREAD",
    "NOREAD",
    " NOREAD ",
    "AB-123",
    "ab123",
    "AB 124",
    "AAB123",
    "--",
]
PLATES += ["AB12", "B123", "ÄB123", "A", "Z", "X.999", "A VERY LONG PLATE INDEED"]
DATE_STRINGS = [
    None,
    "",
    "20240229",
    " 20230115 ",
    "20230229",
    "00000000",
    "00000101",
    "00010101",
]
DATE_STRINGS += [
    "15821010",
    "99991231",
    "99999999",
    "2024-02-03",
    "2024011",
    "２０２４０１０１",
    "20240101\n",
]
DATE_INTEGERS = [
    None,
    0,
    20240229,
    20230229,
    10101,
    101,
    -5,
    -20240101,
    99999999,
    2147483647,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.50", "50.00", "25.00", "-25.00", "9999999.99", "2500"]),
]
TYPES = [None, "", "SEDAN", " LORRY ", "sedan", "MISC", "PKW-A", "GHOST", "X-OLD"]
CODES = [None, " ", "I", "P ", "p", "SPD1", " PARK", "CA", "BT", "EV", "TOO LONG"]


class _RandomDataGenerator(random.Random):
    def vin(self) -> str | None:
        if self.random() < 0.12:
            return self.choice([None, "", "FORZE1JZ", " FORZE1JZW0000000 ", "𝔘" * 9])
        if self.random() < 0.3:
            return f"{self.choice(['NEWAB', 'NEWAC', 'OLDXB'])}{self.randrange(10**9):012d}"
        suffix = self.choice(["", "", "1", "2", "10", " ", " 3", "-and-more-than-fits"])
        return self.choice(["", " "]) + self.choice(BASE_VINS) + suffix

    def plate(self) -> str | None:
        return self.choice(PLATES) if self.random() < 0.4 else f"P{self.randrange(160)}"

    def vehicle(self, isn: int) -> tuple:
        owner = self.choice([None, " ", "OWNER1", "OWNER2 ", "owner1", "ÖWNER345"])
        vin = self.vin()
        year = self.choice([None, 0, 99, 2020, 20201, -2147483648])
        fuels = (
            ["petrol", "petrol", "?"]
            if (vin or "").startswith(("NEW", "OLD"))
            else FUELS
        )
        details = self.choices(TEXTS, k=3)
        return (
            isn,
            self.plate(),
            owner,
            *details,
            year,
            vin,
            self.choice(TYPES),
            self.choice(fuels),
        )

    def fine(self, isn: int) -> tuple:
        fine_no = self.choice([f"F{isn}"] * 8 + [None, " ", "TWICE", " TWICE"])
        details = [self.plate(), *map(self.choice, (DATE_STRINGS, TEXTS, AMOUNTS))]
        if self.random() < 0.15:
            details = [
                "NOREAD",
                "20240229",
                self.choice([None, " "]),
                self.choice(AMOUNTS[:2]),
            ]
        return (
            isn,
            fine_no,
            *details,
            self.choice(CODES),
            self.choice([None, "00000000"]),
        )

    def child_keys(self, parent_keys: list[int]) -> list[tuple[int, int]]:
        index_patterns = [[], [1], [1, 2], [1, 2, 3, 4, 5]]
        index_patterns += [[2, 3], [1, 2, 4], [0, 1], [-1000, 1, 2**31 - 1]]
        return [
            (key, index) for key in parent_keys for index in self.choice(index_patterns)
        ]

    def items(self, make_item) -> list | None:
        length = self.choice([None, 0, 1, 2, 3, 10, 11, 14])
        if length is None:
            return None
        return [self.choice([make_item(), make_item(), None]) for _ in range(length)]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * 5
        self.shuffle(rows)
        return rows

    def extract(self, isns: list[int]) -> dict[TableSpec, list]:
        parent_keys = [*isns, 777, 778]
        return {
            FLAT_VEHICLES: [self.vehicle(isn) for isn in isns],
            FLAT_FINES: [self.fine(isn) for isn in isns],
            FLAT_OFFENCES: [
                (*key, self.choice(CODES)) for key in self.child_keys(parent_keys)
            ],
            FLAT_PAYMENTS: [
                (*key, *map(self.choice, (DATE_STRINGS, AMOUNTS, CODES)))
                for key in self.child_keys(parent_keys)
            ],
        }

    def record(self, row: tuple) -> str | None:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        line = buffer.getvalue().removesuffix("\r\n")
        rest = line.partition(",")[2]
        corrupt = [
            None,
            "",
            " ",
            f"{line},",
            f'{line}"',
            f'"{line}',
            f'1"x,{rest}',
            f"{line}\n",
        ]
        corrupt += [
            f"{key},{rest}"
            for key in ("", "+1", "1.0", "١", "9" * 19, '" 007 "', ' "7"')
        ]
        corrupt += [
            line.replace("25.00", text) for text in ("25.005", "25.", ".5", "12345678")
        ]
        return self.choice(corrupt) if self.random() < 0.25 else line

    def delivery(self, delivery_no: int) -> list[tuple]:
        extract = self.extract(self.sample(range(25), 9))
        files = {
            FILE_NAMES[spec]: [",".join(spec.columns), *map(self.record, rows)]
            for spec, rows in extract.items()
        }
        vehicles = files["vehicles.csv"]
        vehicles[1] = f"{delivery_no},P{delivery_no},,,,,,{BASE_VINS[0]}{delivery_no},,"
        counts = {name: len(lines) - 1 for name, lines in files.items()}
        manifest_fields = {
            "extracted_at": "soon",
            "source": {"desk": 1},
            "files": counts,
        }
        valid = json.dumps(manifest_fields, indent=1)
        manifests = [
            None,
            "",
            valid[:-1],
            f"{valid} x",
            f"[{valid}]",
            f"{valid},{valid}",
            "{}",
        ]
        manifests += [
            valid.replace('"', "'"),
            '{"files": {}}',
            '{"files": {"vehicles.csv": "9"}}',
        ]
        manifests += [
            '{"files": {"vehicles.csv": 9.5}}',
            '{"files": {"vehicles.csv": 9}}',
        ]
        manifests.append(json.dumps({"files": counts | {"vehicles.csv": None}}))
        faults = [{"manifest.json": [manifest]} for manifest in manifests]
        faults += [
            {"manifest.json": []},
            {"traffic_fine_offences.csv": [], "notes.txt": ["stray"]},
            {"traffic_fines.csv": files["traffic_fines.csv"][:1]},
            {"vehicles.csv": vehicles[:-1]},
            {"vehicles.csv": [*vehicles, vehicles[1]]},
            {"vehicles.csv": [f"\ufeff{vehicles[0]}", *vehicles[1:]]},
            {"vehicles.csv": [vehicles[0], '1,P,,,,,,"  ",,', *vehicles[2:]]},
        ]
        for num_columns in (6, 7, 9):
            rows = (self.record(row[:num_columns]) for row in extract[FLAT_VEHICLES])
            faults.append(
                {"vehicles.csv": [",".join(FLAT_VEHICLES.columns[:num_columns]), *rows]}
            )
        files |= {
            "manifest.json": [valid],
            **(faults[delivery_no] if delivery_no < len(faults) else {}),
        }
        return [
            (delivery_no, name, line_no, content, at(delivery_no + len(name)))
            for name, lines in files.items()
            for line_no, content in enumerate(lines, 1)
        ]


def generate_edge_case_register(seed: int) -> dict[TableSpec, list]:
    """Generate every input table with random edge-case values allowed by its schema."""
    rng = _RandomDataGenerator(seed)
    isns = [-101, -100, -1, 0, *range(60, 220), 2**40]
    tables = {spec: rng.with_copies(rows) for spec, rows in rng.extract(isns).items()}

    tables[SOURCE_VEHICLES], tables[SOURCE_FINES] = [], []
    for isn in isns:
        _, plate, owner, *details, year, vin, veh_type, fuel = rng.vehicle(isn)
        costs = (
            rng.choice(TEXTS),
            rng.items(lambda: Decimal(rng.randrange(-5, 9999999))),
        )
        details_struct, costs_struct = rng.choice(
            [(None, costs), (tuple(details), None), (tuple(details), costs)]
        )
        extras = (*rng.choices(CODES, k=2), rng.choice(DATE_INTEGERS), costs_struct)
        chassis = rng.choice([None, b"", b"\x00\xff\n,"])
        tables[SOURCE_VEHICLES].append(
            (
                isn,
                plate,
                chassis,
                owner,
                details_struct,
                year,
                *extras,
                vin,
                veh_type,
                fuel,
            )
        )
        _, fine_no, plate, _, *rest = rng.fine(isn)
        codes = rng.items(lambda: rng.choice(CODES))
        payments = rng.items(
            lambda: tuple(map(rng.choice, (DATE_INTEGERS, AMOUNTS, CODES)))
        )
        tables[SOURCE_FINES].append(
            (
                isn,
                fine_no or "",
                plate,
                rng.choice(DATE_INTEGERS),
                *rest,
                codes,
                payments,
            )
        )

    corrections = []
    for seq_no in range(90):
        isn = rng.choice([*range(190, 230), -1])
        op = rng.choice(["STORE", "UPDATE", "DELETE"])
        record = (isn,) if op == "DELETE" else rng.vehicle(isn)
        corrections.append((seq_no, at(rng.randrange(5)), op, *record))
    tables[VEHICLE_CORRECTIONS] = rng.with_copies(corrections)
    lines = [line for delivery_no in range(28) for line in rng.delivery(delivery_no)]
    tables[DELIVERY_LINES] = rng.with_copies(lines)

    tables[CUSTOMER] = [(1,), (2,)]
    statuses = ["O", "F", "o", "F ", None]
    tables[ORDERS] = [
        (n, rng.choice([1, 2, 3, None]), rng.choice(statuses)) for n in range(12)
    ]
    tables[LINEITEM] = [
        (rng.choice([0, 0, 0, 1, 2, 3, 4, 99]), rng.choice([None, 1, 2, 3]))
        for _ in range(70)
    ]

    tables |= build_lookup_tables()
    tables[VEHICLE_TYPE_MAP] += [("MISC", "UN"), ("GHOST", "??"), ("", "PC")]
    tables[CODE_LOOKUP] += [
        ("OFFENCE", "CA", "Also a way to pay"),
        ("FINE_STATUS", "", "Empty"),
    ]
    tables[VIN_POWERTRAIN_RULE] += [
        (9, "FOR%4", "HEV", 50, "outranks the rule for the engine code"),
        (0, "BMW%1", "STEAM", 100, "ties in priority and names no known powertrain"),
        (10, "KE.\\%", "EV", 100, None),
        (11, "𝔘________________", "EV", 100, None),
        (12, "LINE_B%", "PETROL", -1, None),
        (13, "FORZE%", "PETROL", 200, "always loses"),
    ]
    return tables
