"""Table schemas for the migration: nested source, flat extract, lookups and relational target."""

from decantry.functions.numbers import AMOUNT_TYPE
from decantry.spec import Field, ForeignKey, TableSpec

VIN_LENGTH = 17
PLATE_LIMIT = 3
PLACEHOLDER_VIN = "0" * VIN_LENGTH
UNKNOWN_CODE = "UN"

# Segment widths of a stored VIN. The source uses the suffix to register an additional plate.
VIN_LAYOUT = {"maker": 3, "descriptor": 6, "serial": 8, "suffix": 8}

# Nested source records. The isn is the source's record number.

SOURCE_VEHICLES = TableSpec(
    "source_vehicles",
    (
        Field("isn", "bigint"),
        Field("reg_num"),
        Field("chassis_num", "binary"),
        Field("personnel_id"),
        Field("car_details", "struct<make: string, model: string, color: string>"),
        Field("year", "int"),
        Field("class"),
        Field("lease_pur"),
        Field("date_acq", "int"),
        Field(
            "currency_info",
            "struct<curr_code: string, maint_cost: array<decimal(7,0)>>",
        ),
        Field("vin"),
        Field("veh_type"),
        Field("fuel_desc"),
    ),
    key=("isn",),
)

SOURCE_FINES = TableSpec(
    "source_fines",
    (
        Field("isn", "bigint"),
        Field("fine_no"),
        Field("plate_no"),
        Field("offence_date", "int"),
        Field("location"),
        Field("amount", AMOUNT_TYPE),
        Field("status"),
        Field("offender_id"),
        Field("offence_code", "array<string>"),
        Field(
            "payment",
            f"array<struct<pay_date: int, pay_amt: {AMOUNT_TYPE}, pay_meth: string>>",
        ),
    ),
    key=("isn",),
)

# Flat extract tables. Column widths and required columns mirror the target's constraints.

FLAT_VEHICLES = TableSpec(
    "flat_vehicles",
    (
        Field("isn", "bigint"),
        Field("plate_no", width=15),
        Field("personnel_id", width=8),
        Field("make", width=30),
        Field("model", width=30),
        Field("color", width=15),
        Field("year_built", "int", width=4),
        Field("vin", required=True),
        Field("veh_type", width=8),
        Field("fuel_desc", width=20),
    ),
    key=("isn",),
)

FLAT_FINES = TableSpec(
    "flat_fines",
    (
        Field("isn", "bigint"),
        Field("fine_no", width=10, required=True),
        Field("plate_no", width=15),
        Field("offence_yyyymmdd"),
        Field("location", width=30),
        Field("amount", AMOUNT_TYPE),
        Field("status", width=1),
        Field("offender_national_id", width=8),
    ),
    key=("isn",),
)

FLAT_OFFENCES = TableSpec(
    "flat_offences",
    (
        Field("parent_key", "bigint"),
        Field("occurrence_index", "int", width=3),
        Field("offence_code", width=4, required=True),
    ),
    key=("parent_key", "occurrence_index"),
    foreign_keys=(ForeignKey("parent_key", FLAT_FINES),),
)

FLAT_PAYMENTS = TableSpec(
    "flat_payments",
    (
        Field("parent_key", "bigint"),
        Field("occurrence_index", "int", width=3),
        Field("paid_yyyymmdd"),
        Field("paid_amount", AMOUNT_TYPE),
        Field("payment_method", width=2),
    ),
    key=("parent_key", "occurrence_index"),
    foreign_keys=(ForeignKey("parent_key", FLAT_FINES),),
)

FILE_NAMES = {
    FLAT_VEHICLES: "vehicles.csv",
    FLAT_FINES: "traffic_fines.csv",
    FLAT_OFFENCES: "traffic_fine_offences.csv",
    FLAT_PAYMENTS: "traffic_fine_payments.csv",
}
FLAT_TABLES = tuple(FILE_NAMES)

# Input feeds received after, or in place of, an extract.

VEHICLE_CORRECTIONS = TableSpec(
    "vehicle_corrections",
    (
        Field("correction_id", "bigint"),
        Field("changed_at", "timestamp"),
        Field("change_kind"),
        *FLAT_VEHICLES.fields,
    ),
    key=("correction_id",),
)

DELIVERY_LINES = TableSpec(
    "delivery_lines",
    (
        Field("delivery_id", "bigint"),
        Field("file_name"),
        Field("line_no", "bigint"),
        Field("content"),
        Field("received_at", "timestamp"),
    ),
    key=("delivery_id", "file_name", "line_no"),
)

# Lookup tables.

CODE_LOOKUP = TableSpec(
    "code_lookup",
    (
        Field("domain", width=20),
        Field("code", width=10),
        Field("description", width=60, required=True),
    ),
    key=("domain", "code"),
)

VEHICLE_TYPE = TableSpec(
    "vehicle_type",
    (Field("type_code", width=2), Field("description", width=40, required=True)),
    key=("type_code",),
)

VEHICLE_TYPE_MAP = TableSpec(
    "vehicle_type_map",
    (Field("source_type", width=8), Field("type_code", width=2, required=True)),
    key=("source_type",),
    foreign_keys=(ForeignKey("type_code", VEHICLE_TYPE),),
)

POWERTRAIN_TYPE = TableSpec(
    "powertrain_type",
    (Field("code", width=6), Field("description", width=60, required=True)),
    key=("code",),
)

VIN_POWERTRAIN_RULE = TableSpec(
    "vin_powertrain_rule",
    (
        Field("rule_id", "bigint"),
        Field("vin_pattern", width=VIN_LENGTH, required=True),
        Field("powertrain_code", width=6, required=True),
        Field("priority", "int", required=True),
        Field("note", width=60),
    ),
    key=("rule_id",),
    foreign_keys=(ForeignKey("powertrain_code", POWERTRAIN_TYPE),),
)

LOOKUP_TABLES = (
    CODE_LOOKUP,
    VEHICLE_TYPE,
    VEHICLE_TYPE_MAP,
    POWERTRAIN_TYPE,
    VIN_POWERTRAIN_RULE,
)

# Row count of each lookup table when it was seeded or intentionally updated.
SEED_COUNT = TableSpec(
    "seed_count",
    (Field("table_name", width=30), Field("seeded_rows", "bigint", required=True)),
    key=("table_name",),
)

# Custom fuel rules for a target that overrides the defaults, one row per keyword. The
# match_type is "contains" or "equals".
FUEL_RULE = TableSpec(
    "fuel_rule",
    (
        Field("place", "int"),
        Field("code", required=True),
        Field("match_type", width=8, required=True),
        Field("keyword", required=True),
    ),
    key=("place",),
)

# Target tables. Child tables store both the natural key and the surrogate key of their parent.

VEHICLE = TableSpec(
    "vehicle",
    (
        Field("vehicle_id", "bigint"),
        Field("source_isn", "bigint", required=True),
        Field("vin", width=VIN_LENGTH, required=True),
        Field("owner_national_id", width=8),
        Field("make", width=30),
        Field("model", width=30),
        Field("color", width=15),
        Field("year_built", "int", width=4),
        Field("source_vehicle_type", width=8),
        Field("vehicle_type_code", width=2),
        Field("source_fuel_desc", width=20),
        Field("powertrain_code", width=6),
        Field("powertrain_source", width=20),
    ),
    key=("vehicle_id",),
    unique=("source_isn", "vin"),
    foreign_keys=(
        ForeignKey("vehicle_type_code", VEHICLE_TYPE),
        ForeignKey("powertrain_code", POWERTRAIN_TYPE),
    ),
)

VEHICLE_PLATE = TableSpec(
    "vehicle_plate",
    (
        Field("vehicle_id", "bigint"),
        Field("vin", width=VIN_LENGTH, required=True),
        Field("plate_seq", "int", width=1),
        Field("plate_no", width=15),
        Field("source_isn", "bigint", required=True),
    ),
    key=("vehicle_id", "plate_seq"),
    unique=("source_isn",),
    foreign_keys=(ForeignKey("vehicle_id", VEHICLE),),
    indexed=("plate_no",),
)

TRAFFIC_FINE = TableSpec(
    "traffic_fine",
    (
        Field("fine_id", "bigint"),
        Field("source_isn", "bigint", required=True),
        Field("fine_no", width=10, required=True),
        Field("vehicle_id", "bigint"),
        Field("vin", width=VIN_LENGTH),
        Field("plate_no", width=15),
        Field("offence_date", "date"),
        Field("location", width=30),
        Field("amount", AMOUNT_TYPE),
        Field("status_code", width=1),
        Field("status", width=30),
        Field("offender_national_id", width=8),
    ),
    key=("fine_id",),
    unique=("source_isn", "fine_no"),
    foreign_keys=(ForeignKey("vehicle_id", VEHICLE),),
)

TRAFFIC_FINE_OFFENCE = TableSpec(
    "traffic_fine_offence",
    (
        Field("fine_id", "bigint"),
        Field("fine_isn", "bigint", required=True),
        Field("seq_no", "int", width=3),
        Field("offence_code", width=4, required=True),
        Field("offence_desc", width=60),
    ),
    key=("fine_id", "seq_no"),
    foreign_keys=(ForeignKey("fine_id", TRAFFIC_FINE),),
)

TRAFFIC_FINE_PAYMENT = TableSpec(
    "traffic_fine_payment",
    (
        Field("fine_id", "bigint"),
        Field("fine_isn", "bigint", required=True),
        Field("seq_no", "int", width=3),
        Field("paid_date", "date"),
        Field("paid_amount", AMOUNT_TYPE),
        Field("method_code", width=2),
        Field("method", width=30),
    ),
    key=("fine_id", "seq_no"),
    foreign_keys=(ForeignKey("fine_id", TRAFFIC_FINE),),
)

MIGRATION_REJECT = TableSpec(
    "migration_reject",
    (
        Field("reject_id", "bigint"),
        Field("source_file", width=30, required=True),
        Field("source_isn", "bigint", required=True),
        Field("reason", width=60, required=True),
        Field("detail", width=200),
    ),
    key=("reject_id",),
)

KEY_MAP = TableSpec(
    "key_map",
    (
        Field("entity"),
        Field("source_key"),
        Field("surrogate_id", "bigint", required=True),
    ),
    key=("entity", "source_key"),
)

# In dependency order: parent tables come before their children.
TARGET_TABLES = (
    VEHICLE,
    VEHICLE_PLATE,
    TRAFFIC_FINE,
    TRAFFIC_FINE_OFFENCE,
    TRAFFIC_FINE_PAYMENT,
    MIGRATION_REJECT,
)

# Columns that uniquely identify a row in each target table, without using surrogate keys.
NATURAL_KEYS = {
    VEHICLE: ("vin",),
    VEHICLE_PLATE: ("vin", "plate_seq"),
    TRAFFIC_FINE: ("source_isn",),
    TRAFFIC_FINE_OFFENCE: ("fine_isn", "seq_no"),
    TRAFFIC_FINE_PAYMENT: ("fine_isn", "seq_no"),
    MIGRATION_REJECT: ("source_file", "source_isn"),
}
