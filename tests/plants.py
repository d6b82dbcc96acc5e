"""Builders for small test input tables. All names, codes and remarks are synthetic."""

import random
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from tempfile import mkdtemp

import pyarrow as pa
import pyarrow.parquet as pq

from floorgauge.sources.model import (
    CHILD_LOGS,
    DIM_DOWNTIME_REASON,
    DIM_MACHINE,
    DIM_PRODUCT,
    DIM_SCRAP_REASON,
    DOWNTIME_EVENTS,
    INPUTS,
    LOG_INBOX,
    LOGS,
    MACHINE_TIERS,
    MASTER_INBOX,
    PRODUCTION_LOG,
    QUALITY_LOG,
    SHIFT_LOG,
    SHIFT_START_HOURS,
    SHIFT_VOIDS,
)
from floorgauge.sources.schema import Table

INT_MAX = 2**31 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


class PlantBuilder:
    """Test data builder that accumulates rows for all input tables."""

    def __init__(self) -> None:
        self.rows: dict[Table, list[dict]] = {table: [] for table in INPUTS}

    def add(self, table: Table, *values: object, **overrides: object) -> dict:
        """Add a row from values in column order and keyword overrides; other columns are null."""
        row = dict(zip(table.columns, values)) | overrides
        self.rows[table].append(row)
        return row

    def add_next(self, table: Table, *values: object, **overrides: object) -> dict:
        """Like ``add``, with an auto-incremented key in the first column."""
        key = self.rows[table][-1][table.key] + 1 if self.rows[table] else 1
        return self.add(table, key, *values, **overrides)

    def machine(
        self, code: str, plant="A", workshop="W1", line="L1", active=True
    ) -> None:
        self.add_next(DIM_MACHINE, code, code, line, workshop, plant, active)

    def product(self, code: str, cycle_time="18.00", cavities=1, category=None) -> None:
        self.add_next(
            DIM_PRODUCT, code, code, category, None, cavities, Decimal(cycle_time)
        )

    def stop_reason(self, code: str, category: str, planned=False) -> None:
        self.add_next(DIM_DOWNTIME_REASON, code, code, category, planned)

    def defect(self, code: str, category: str) -> None:
        self.add_next(DIM_SCRAP_REASON, code, code, category)

    def shift(
        self, day: date | str, shift_number: int, machine: str, **overrides: object
    ) -> dict:
        day = date.fromisoformat(str(day))
        shift_type = f"SHIFT_{shift_number}"
        start = datetime.combine(day, time(SHIFT_START_HOURS[shift_type]), timezone.utc)
        end = start + timedelta(hours=8)
        return self.add_next(
            SHIFT_LOG, day, shift_type, machine, start, end, **overrides
        )

    def stop(
        self,
        shift: dict,
        offset: float,
        duration: float,
        reason: str,
        planned=False,
        **overrides,
    ):
        """Add a downtime event; ``offset`` from the shift start and ``duration`` are in seconds."""
        start = shift["shift_start_time"] + timedelta(seconds=offset)
        values = (start, start + timedelta(seconds=duration), planned, reason)
        return self.add_next(
            DOWNTIME_EVENTS, shift["shift_log_id"], *values, **overrides
        )

    def run(
        self,
        shift: dict,
        product: str,
        strokes: int,
        cycle_time="18.00",
        cavities=1,
        **overrides,
    ):
        interval = (shift["shift_start_time"], shift["shift_end_time"])
        values = (product, Decimal(cycle_time), cavities, strokes, *interval)
        return self.add_next(
            PRODUCTION_LOG, shift["shift_log_id"], *values, **overrides
        )

    def count(
        self, shift: dict, product: str, good: int, scrap: int, defect=None, **overrides
    ):
        values = (product, good, scrap, defect)
        return self.add_next(QUALITY_LOG, shift["shift_log_id"], *values, **overrides)

    def find_shift(self, shift_log_id: int) -> dict:
        return next(
            row for row in self.rows[SHIFT_LOG] if row["shift_log_id"] == shift_log_id
        )

    def remove_shift(self, shift_log_id: int) -> None:
        for log in LOGS:
            self.rows[log] = [
                r for r in self.rows[log] if r["shift_log_id"] != shift_log_id
            ]

    def copy_shift(self, shift_log_id: int) -> dict:
        """Duplicate a shift and all its child rows with new IDs."""

        def copy_row(log: Table, row: dict) -> dict:
            return self.add_next(
                log, **{name: row[name] for name in row if name != log.key}
            )

        new_shift = copy_row(SHIFT_LOG, self.find_shift(shift_log_id))
        for log in CHILD_LOGS:
            for row in [r for r in self.rows[log] if r["shift_log_id"] == shift_log_id]:
                copy_row(log, row | {"shift_log_id": new_shift["shift_log_id"]})
        return new_shift

    def save(self, parent_dir: Path) -> str:
        """Write all tables as Parquet to a new directory in ``parent_dir`` and return its path."""
        output_dir = mkdtemp(dir=parent_dir)
        for table, rows in self.rows.items():
            write_rows(Path(output_dir) / f"{table.name}.parquet", table, rows)
        return output_dir


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        [(column.name, _ARROW_TYPES[column.type]) for column in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def build_master_data() -> PlantBuilder:
    """Build a plant with two machines, two products, a few reason codes and empty logs."""
    plant = PlantBuilder()
    plant.machine("M1")
    plant.machine("M2", "B", "W2", "L2", active=False)
    plant.product("P1")
    plant.product("P2", "12.00", 2)
    plant.stop_reason("JAM", "Breakdown")
    plant.stop_reason("TOOL_SWAP", "Changeover")
    plant.stop_reason("NO_RESIN", "Supply")
    plant.stop_reason("FUSE", "Breakdown")
    plant.stop_reason("MEAL_PAUSE", "Scheduled", planned=True)
    for code, category in [
        ("FIN", "Tool"),
        ("VOID", "Melt"),
        ("BENT", "Cool"),
        ("SPECK", "Melt"),
    ]:
        plant.defect(code, category)
    return plant


def build_worked_example() -> PlantBuilder:
    """Build nine shifts with hand-calculated metrics, each covering a different rule."""
    plant = build_master_data()

    baseline = plant.shift("2026-02-01", 1, "M1")
    plant.stop(baseline, 14400, 1800, "MEAL_PAUSE", planned=True)
    plant.stop(baseline, 3600, 3600, "JAM")
    plant.run(baseline, "P1", 1200)
    plant.count(baseline, "P1", 1171, 29, "FIN")

    above_ideal_rate = plant.shift("2026-02-01", 2, "M1")
    plant.run(above_ideal_rate, "P2", 2000, "12.00", 2)
    plant.count(above_ideal_rate, "P2", 3900, 100, "VOID")

    two_products = plant.shift("2026-02-28", 3, "M1")
    plant.stop(two_products, 10800, 3600, "NO_RESIN")
    plant.run(two_products, "P1", 600)
    plant.run(two_products, "P2", 400, "12.00", 2)
    plant.count(two_products, "P1", 588, 12)

    full_outage = plant.shift("2026-03-01", 1, "M1")
    plant.stop(full_outage, 0, 28800, "JAM")
    plant.count(full_outage, "P1", 0, 7, "BENT")

    overlapping_downtime = plant.shift("2026-03-01", 1, "M2")
    plant.stop(overlapping_downtime, 0, 18000, "JAM")
    plant.stop(overlapping_downtime, 3600, 18000, "TOOL_SWAP")
    plant.run(overlapping_downtime, "P1", 100)
    plant.count(overlapping_downtime, "P1", 100, 0, "FIN")

    downtime_overrun = plant.shift("2026-03-01", 2, "M2")
    plant.stop(downtime_overrun, 0, 32400, "TOOL_SWAP", planned=True)
    plant.run(downtime_overrun, "P1", 0)

    two_runs = plant.shift("2026-03-01", 3, "M2")
    plant.stop(two_runs, 60, 0, "FUSE")
    plant.stop(two_runs, 120, 0.2, "FUSE")
    plant.run(two_runs, "P1", 500)
    plant.run(two_runs, "P1", 300, "20.00", 2)
    plant.count(two_runs, "P1", 450, 50, "SPECK")
    plant.count(two_runs, "P1", 450, 50, "SPECK")

    unknown_machine = plant.shift("2026-03-02", 1, "MX")
    plant.stop(unknown_machine, 0, 900, "JAM")
    plant.run(unknown_machine, "P1", 1000)

    rounding_tie = plant.shift("2026-03-02", 1, "M2")
    plant.stop(rounding_tie, 0, 600, "UNLISTED")
    plant.run(rounding_tie, "P1", 1400)
    plant.run(rounding_tie, "PX", 50, "10.00")
    plant.count(rounding_tie, "P1", 57, 743, "FIN")
    return plant


# Deliberately malformed synthetic strings that stress CSV handling and comparisons.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "#hash",
        "\ufeffmark",
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "\n",
        " padded\t",
        'said "no", twice',
        "nul\0byte",
    ),
    *("caf\u00e9", "cafe\u0301", "\U0001f527 \u5df2\u68c0\u67e5", "long " * 5000),
]


def build_edge_case_plant(seed: int = 1) -> PlantBuilder:
    """Build random rows that satisfy the log constraints but have many ties, extremes and typos."""
    rng = random.Random(seed)
    plant = build_master_data()
    # The last two codes sort in opposite orders by code point and by UTF-16 code unit.
    for code in ("m1", "M3", "", "\U0001f527", "\uff2d"):
        plant.machine(code, rng.choice("AB"), active=rng.choice([True, False, None]))
    plant.machine("never used", "C")
    plant.product("P|3", "0.01", category="Caps")
    plant.stop_reason("Supply", "breakdown")
    plant.defect("unclassified", "FIN")
    for log in CHILD_LOGS:
        first_id = rng.choice([-40, 131_000, 2**40])
        _add_edge_case_child(rng, plant, log, plant.shift("2025-12-29", 1, "M1"))[
            log.key
        ] = first_id
    plant.shift("2026-04-30", 3, "M2")["shift_log_id"] = 131_000

    days = [
        "2025-12-31",
        "2026-01-01",
        "2026-02-27",
        "2026-02-28",
        "2026-03-01",
        "2026-03-02",
    ]
    days += [
        "2026-03-28",
        "2026-03-31",
        "2026-04-01",
        "2026-04-04",
        "2026-04-05",
        "2026-04-24",
    ]
    for _ in range(160):
        shift = plant.shift(rng.choice(days), rng.randint(1, 3), rng.choice(_MACHINES))
        shift["shift_end_time"] += timedelta(
            seconds=rng.choice([0, 0, 0, 0.005, -28799.5, 7200])
        )
        shift["operator_id"] = rng.choice([None, "", " ", "B1", "b1", "B2"])
        shift["created_at"] = _random_arrival_time(rng, shift)
        for log in CHILD_LOGS:
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
                _add_edge_case_child(rng, plant, log, shift)
        if rng.random() < 0.05:
            plant.copy_shift(shift["shift_log_id"])
    skewed_shift = plant.shift("2026-03-15", 2, "M1", created_at=utc("2026-03-15"))
    for log in CHILD_LOGS:
        for _ in range(150):
            _add_edge_case_child(rng, plant, log, skewed_shift)

    shift_ids = [row["shift_log_id"] for row in plant.rows[SHIFT_LOG]]
    for shift_log_id in rng.choices([*shift_ids[:40], -7, 2**50], k=25):
        plant.add(SHIFT_VOIDS, shift_log_id)
    for _ in range(14):
        rated_on = rng.choice(
            [None, date(1969, 1, 1), date(2026, 1, 1), date(2026, 1, 1)]
        )
        tier = rng.choice(["lead", "steady", "watch", "watch", "Watch", None])
        plant.add(MACHINE_TIERS, rng.choice([*_MACHINES, None]), tier, rated_on)
    _add_edge_case_inboxes(rng, plant)
    return plant


_MACHINES = [
    "M1",
    "M1",
    "M1",
    "M1",
    "M2",
    "m1",
    "M3",
    "",
    "\U0001f527",
    "\uff2d",
    " M1 ",
    "NEW",
]
_PRODUCTS = ["P1", "P1", "P1", "P2", "P2", "P|3", "p1 ", "NEW"]
_REASONS = [
    "JAM",
    "JAM",
    "JAM",
    "FUSE",
    "TOOL_SWAP",
    "NO_RESIN",
    "MEAL_PAUSE",
    "Supply",
    "jam",
    "",
]
_DIMENSION_NAMES = ["machine", "product", "downtime_reason", "scrap_reason"]
_DEFECTS = ["FIN", "FIN", "VOID", "SPECK", "unclassified", "fin\t", "", None]


def _random_arrival_time(rng: random.Random, shift: dict) -> datetime | None:
    delay = timedelta(hours=rng.choice([-8, 0, 0, 2, 24, 48, 168, 1500]))
    delay += timedelta(microseconds=rng.choice([0, 0, 1]))
    return None if rng.random() < 0.1 else shift["shift_end_time"] + delay


def _add_edge_case_child(
    rng: random.Random, plant: PlantBuilder, log: Table, shift: dict
) -> dict:
    choice = rng.choice
    offset = 1800 * rng.randint(-2, 17)
    if log is DOWNTIME_EVENTS:
        duration = choice(
            [0, 0.000001, 0.005, 0.3, 60, 600, 1800, 1800, 1800, 3600, 5400.25]
        )
        duration = choice([30000, 1_300_000]) if rng.random() < 0.015 else duration
        offset -= 2_000_000_000 if rng.random() < 0.02 else 0
        row = plant.stop(
            shift, offset, duration, choice(_REASONS), planned=rng.random() < 0.3
        )
        row["remarks"] = choice(EDGE_CASE_TEXTS)
    elif log is PRODUCTION_LOG:
        cycle_time = choice(["0.01", "12.00", "18.00", "18.00", "999999.99"])
        strokes = choice([0, 1, 400, 800, INT_MAX])
        row = plant.run(shift, choice(_PRODUCTS), strokes, cycle_time, choice([1, 2]))
        row["start_time"] += timedelta(seconds=offset)
        row["end_time"] = row["start_time"] + timedelta(
            seconds=choice([0, 0.000001, 1800, 14400])
        )
    else:
        good = choice([0, 57, 190, 800, 800, INT_MAX])
        scrap = choice([0, 0, 10, 11, 743, 743])
        scrap = INT_MAX if rng.random() < 0.05 else scrap
        row = plant.count(shift, choice(_PRODUCTS), good, scrap, choice(_DEFECTS))
    row["created_at"] = _random_arrival_time(rng, shift)
    if len(plant.rows[log]) > 1 and rng.random() < 0.1:
        plant.add(log, **row | {log.key: row[log.key] + 1})
    return row


def _add_edge_case_inboxes(rng: random.Random, plant: PlantBuilder) -> None:
    def fuzz(default: object, *edge_cases: object) -> object:
        return rng.choice([None, *edge_cases]) if rng.random() < 0.06 else default

    def fuzz_code(codes: list) -> object:
        return fuzz(rng.choice(codes), "\U0001f527" * 50, "x" * 50 + " ")

    def add_with_duplicates(inbox: Table, **entry: object) -> None:
        entry["received_at"] = utc("2026-05-01") + timedelta(rng.randrange(9))
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            plant.add(inbox, **entry)

    for entry_id in range(131_000, 131_400):
        day = date(2026, 4, 24) + timedelta(rng.choice([0, 6, 7, 8, 9]))
        start = datetime.combine(day, time(6), timezone.utc)
        log = SHIFT_LOG if entry_id % 8 == 0 else rng.choice(CHILD_LOGS)
        duration = timedelta(hours=8 if log is SHIFT_LOG else 1)
        add_with_duplicates(
            LOG_INBOX,
            entry_id=entry_id,
            log_name=fuzz(log.name, "Shift_Log", ""),
            shift_entry_id=fuzz(
                rng.randrange(131_000, 131_400, 8), entry_id, entry_id + 1, 5
            ),
            shift_date=fuzz(day),
            shift_type=fuzz(f"SHIFT_{rng.randint(1, 3)}", "shift_1", "SHIFT_1    "),
            machine_code=fuzz_code(_MACHINES),
            operator_id=fuzz_code(["B1", None]),
            start_time=fuzz(start),
            end_time=fuzz(start + duration, start, start - timedelta.resolution),
            is_planned=fuzz(rng.random() < 0.5),
            reason_code=fuzz_code(_REASONS),
            remarks=rng.choice(EDGE_CASE_TEXTS),
            product_code=fuzz_code(_PRODUCTS),
            ideal_cycle_time_sec=fuzz(
                Decimal(18), *map(Decimal, ["0", "999999.99", "-1000000"])
            ),
            cavities=fuzz(2, 0, INT_MAX + 1),
            total_strokes=fuzz(400, -1, INT_MAX, -INT_MAX - 2),
            good_pieces=fuzz(700, -1, -INT_MAX - 1),
            scrap_pieces=fuzz(30, -1, INT_MAX + 1),
        )
    for entry_id in rng.sample(range(1000), 120):
        add_with_duplicates(
            MASTER_INBOX,
            entry_id=entry_id,
            dim_name=fuzz(rng.choice(_DIMENSION_NAMES), "?"),
            code=fuzz_code(["M1", "P1", "JAM", "FIN", "NEW", "NEW", "new", "NEW ", ""]),
            display_name=fuzz(f"offer {entry_id}", "n" * 100, "n" * 101),
            category=fuzz_code(["Caps"]),
            line_name=fuzz_code(["L9"]),
            workshop_name=fuzz_code(["W9"]),
            plant_name=fuzz_code(["C", None]),
            customer_name=fuzz_code(["Buyer", None]),
            default_cavities=rng.choice([None, 0, 4]),
            ideal_cycle_time_sec=fuzz(Decimal("7.5"), Decimal(-1)),
            is_planned=fuzz(rng.random() < 0.5),
        )
