"""The data model: four shop-floor logs, five dimensions, three facts and the unvalidated inputs.

A stroke is one machine cycle and yields one piece per mold cavity.
"""

from floorgauge.sources.schema import (
    Dimension,
    Field,
    Table,
    id_partition_expr,
    text,
    unconstrained_fields,
)

# UTC start hour of each of the three daily shifts, and the shift length.
SHIFT_START_HOURS = {"SHIFT_1": 6, "SHIFT_2": 14, "SHIFT_3": 22}
SHIFT_HOURS = 8

# Downtime reason category that indicates a machine failure.
BREAKDOWN = "Breakdown"

_CREATED_AT = Field("created_at", "timestamp", required=False)
_SHIFT_TYPE_RULE = {"shift_type": f"{{shift_type}} IN {tuple(SHIFT_START_HOURS)}"}
_MONTH_PARTITION = "date_key DIV 100"
_DATE_MACHINE_COLUMNS = ("date_key", "machine_key")
_SHIFT_ID_PARTITION = id_partition_expr("shift_log_id")

SHIFT_LOG = Table(
    "shift_log",
    (
        Field("shift_log_id", "bigint"),
        Field("shift_date", "date"),
        text("shift_type", 10),
        text("machine_code", 50),
        Field("shift_start_time", "timestamp"),
        Field("shift_end_time", "timestamp"),
        text("operator_id", 50, required=False),
        _CREATED_AT,
    ),
    rules={"shift_time": "{shift_end_time} > {shift_start_time}", **_SHIFT_TYPE_RULE},
    partition=_SHIFT_ID_PARTITION,
)

DOWNTIME_EVENTS = Table(
    "downtime_events",
    (
        Field("downtime_event_id", "bigint"),
        Field("shift_log_id", "bigint"),
        Field("start_time", "timestamp"),
        Field("end_time", "timestamp"),
        Field("is_planned", "boolean"),
        text("downtime_reason_code", 50),
        Field("remarks", "string", required=False),
        _CREATED_AT,
    ),
    rules={"downtime_time": "{end_time} >= {start_time}"},
    parents=(SHIFT_LOG,),
    partition=_SHIFT_ID_PARTITION,
)

PRODUCTION_LOG = Table(
    "production_log",
    (
        Field("production_log_id", "bigint"),
        Field("shift_log_id", "bigint"),
        text("product_code", 50),
        Field("ideal_cycle_time_sec", "decimal(8,2)"),
        Field("cavities", "int", default=1),
        Field("total_strokes", "int", default=0),
        Field("start_time", "timestamp"),
        Field("end_time", "timestamp"),
        _CREATED_AT,
    ),
    rules={
        "production_time": "{end_time} >= {start_time}",
        "strokes": "{total_strokes} >= 0",
        "cavities": "{cavities} > 0",
        "cycle_time": "{ideal_cycle_time_sec} > 0",
    },
    parents=(SHIFT_LOG,),
    partition=_SHIFT_ID_PARTITION,
)

QUALITY_LOG = Table(
    "quality_log",
    (
        Field("quality_log_id", "bigint"),
        Field("shift_log_id", "bigint"),
        text("product_code", 50),
        Field("good_pieces", "int", default=0),
        Field("scrap_pieces", "int", default=0),
        text("scrap_reason_code", 50, required=False),
        _CREATED_AT,
    ),
    rules={"good_pieces": "{good_pieces} >= 0", "scrap_pieces": "{scrap_pieces} >= 0"},
    parents=(SHIFT_LOG,),
    partition=_SHIFT_ID_PARTITION,
)

CHILD_LOGS = (DOWNTIME_EVENTS, PRODUCTION_LOG, QUALITY_LOG)
LOGS = (SHIFT_LOG, *CHILD_LOGS)

DIM_DATE = Dimension(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "int"),
        Field("quarter", "int"),
        text("quarter_name", 10),
        Field("month", "int"),
        text("month_name", 20),
        text("month_year", 10),
        Field("week_of_year", "int"),
        Field("day_of_month", "int"),
        Field("day_of_week", "int"),
        text("day_name", 20),
        Field("is_weekend", "boolean"),
        Field("is_holiday", "boolean", required=False),
    ),
    short=True,
)

DIM_MACHINE = Dimension(
    "dim_machine",
    (
        Field("machine_key", "bigint"),
        text("machine_code", 50),
        text("machine_name", 100),
        text("line_name", 50),
        text("workshop_name", 50),
        text("plant_name", 50, default="Main plant"),
        Field("is_active", "boolean", required=False, default=True),
    ),
)

DIM_PRODUCT = Dimension(
    "dim_product",
    (
        Field("product_key", "bigint"),
        text("product_code", 50),
        text("product_name", 100),
        text("category", 50, required=False),
        text("customer_name", 50, required=False),
        Field("default_cavities", "int", default=1),
        Field("ideal_cycle_time_sec", "decimal(8,2)"),
    ),
    short=True,
)

DIM_DOWNTIME_REASON = Dimension(
    "dim_downtime_reason",
    (
        Field("reason_key", "bigint"),
        text("reason_code", 50),
        text("reason_name", 100),
        text("category", 50),
        Field("is_planned", "boolean"),
    ),
    short=True,
)

DIM_SCRAP_REASON = Dimension(
    "dim_scrap_reason",
    (
        Field("scrap_reason_key", "bigint"),
        text("scrap_reason_code", 50),
        text("scrap_reason_name", 100),
        text("category", 50),
    ),
    short=True,
)

MASTER_DATA = (DIM_MACHINE, DIM_PRODUCT, DIM_DOWNTIME_REASON, DIM_SCRAP_REASON)
DIMENSIONS = (DIM_DATE, *MASTER_DATA)

# Log columns that hold a code, each with the dimension it references.
CODED_COLUMNS = (
    (SHIFT_LOG, "machine_code", DIM_MACHINE),
    (DOWNTIME_EVENTS, "downtime_reason_code", DIM_DOWNTIME_REASON),
    (PRODUCTION_LOG, "product_code", DIM_PRODUCT),
    (QUALITY_LOG, "product_code", DIM_PRODUCT),
    (QUALITY_LOG, "scrap_reason_code", DIM_SCRAP_REASON),
)

OEE_GRAIN = ["date_key", "machine_key", "product_key", "shift_type"]

# The columns ending in _pct are fractions from 0 to 1.
OEE_MEASURES = (
    Field("planned_production_time_sec", "decimal(10,2)"),
    Field("operating_time_sec", "decimal(10,2)"),
    Field("planned_downtime_sec", "decimal(10,2)"),
    Field("unplanned_downtime_sec", "decimal(10,2)"),
    Field("total_strokes", "bigint"),
    Field("total_pieces", "bigint"),
    Field("good_pieces", "bigint"),
    Field("scrap_pieces", "bigint"),
    Field("ideal_cycle_time_sec", "decimal(8,2)"),
    Field("availability_pct", "decimal(6,4)"),
    Field("performance_pct", "decimal(6,4)"),
    Field("quality_pct", "decimal(6,4)"),
    Field("oee_pct", "decimal(6,4)"),
)

# One row per logged shift and product; shifts entered twice are not deduplicated.
SHIFT_OEE = Table(
    "shift_oee",
    (
        Field("date_key", "int"),
        Field("machine_key", "bigint"),
        Field("product_key", "bigint"),
        text("shift_type", 10),
        Field("shift_log_id", "bigint"),
        *OEE_MEASURES,
    ),
)

# One row per OEE_GRAIN.
FACT_OEE = Table(
    "fact_oee_summary",
    (Field("fact_id", "bigint"), *SHIFT_OEE.fields, _CREATED_AT),
    rules=_SHIFT_TYPE_RULE,
    parents=(DIM_DATE, DIM_MACHINE, DIM_PRODUCT),
    unique={"grain": OEE_GRAIN},
    partition=_MONTH_PARTITION,
    order=_DATE_MACHINE_COLUMNS,
    packed=True,
)

FACT_DOWNTIME = Table(
    "fact_downtime_event",
    (
        Field("downtime_fact_id", "bigint"),
        Field("date_key", "int"),
        Field("machine_key", "bigint"),
        Field("reason_key", "bigint"),
        text("shift_type", 10),
        Field("downtime_duration_min", "decimal(8,2)"),
        Field("is_planned", "boolean"),
    ),
    rules=_SHIFT_TYPE_RULE,
    parents=(DIM_DATE, DIM_MACHINE, DIM_DOWNTIME_REASON),
    partition=_MONTH_PARTITION,
    order=_DATE_MACHINE_COLUMNS,
    packed=True,
)

FACT_SCRAP = Table(
    "fact_scrap_event",
    (
        Field("scrap_fact_id", "bigint"),
        Field("date_key", "int"),
        Field("machine_key", "bigint"),
        Field("product_key", "bigint"),
        Field("scrap_reason_key", "bigint"),
        text("shift_type", 10),
        Field("scrap_pieces", "int"),
    ),
    rules={**_SHIFT_TYPE_RULE, "scrap_pieces": "{scrap_pieces} > 0"},
    parents=(DIM_DATE, DIM_MACHINE, DIM_PRODUCT, DIM_SCRAP_REASON),
    partition=_MONTH_PARTITION,
    order=_DATE_MACHINE_COLUMNS,
    packed=True,
)

EVENT_FACTS = (FACT_DOWNTIME, FACT_SCRAP)
FACTS = (FACT_OEE, *EVENT_FACTS)

# Staged entries to append to a log. Rows with the same entry_id are redelivered duplicates,
# and a child entry references its shift by that shift's entry_id.
LOG_INBOX = Table(
    "log_inbox",
    unconstrained_fields(
        entry_id="bigint",
        log_name="string",
        shift_entry_id="bigint",
        shift_date="date",
        shift_type="string",
        machine_code="string",
        operator_id="string",
        start_time="timestamp",
        end_time="timestamp",
        is_planned="boolean",
        reason_code="string",
        remarks="string",
        product_code="string",
        ideal_cycle_time_sec="decimal(12,2)",
        cavities="bigint",
        total_strokes="bigint",
        good_pieces="bigint",
        scrap_pieces="bigint",
        received_at="timestamp",
    ),
)

# Staged dimension rows. Rows with the same entry_id are redelivered duplicates.
MASTER_INBOX = Table(
    "master_inbox",
    unconstrained_fields(
        entry_id="bigint",
        dim_name="string",
        code="string",
        display_name="string",
        category="string",
        line_name="string",
        workshop_name="string",
        plant_name="string",
        customer_name="string",
        default_cavities="int",
        ideal_cycle_time_sec="decimal(8,2)",
        is_planned="boolean",
        received_at="timestamp",
    ),
)

# Machine tiers, maintained manually by the planners.
MACHINE_TIERS = Table(
    "machine_tiers",
    unconstrained_fields(machine_code="string", tier="string", assigned_on="date"),
)

# Requests to delete a logged shift.
SHIFT_VOIDS = Table(
    "shift_voids",
    unconstrained_fields(
        shift_log_id="bigint", requested_at="timestamp", note="string"
    ),
)

INPUTS = (*LOGS, *MASTER_DATA, LOG_INBOX, MASTER_INBOX, MACHINE_TIERS, SHIFT_VOIDS)
TABLES = (*INPUTS, DIM_DATE, *FACTS)
