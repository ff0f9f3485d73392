"""Map flat fines, offences and payments to target rows. Inputs are trimmed extract rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decantry.functions.dates import parse_numeric_date
from decantry.operators.aggregates import aggregate_having
from decantry.operators.joins import decode, resolve_reference
from decantry.operators.routing import RejectSpec, build_warning_rejects, union_rejects
from decantry.operators.skew import HotKeys
from decantry.plans.load.vehicles import build_vehicle_plate
from decantry.plans.schemas import FILE_NAMES, FLAT_FINES, PLATE_LIMIT

UNRESOLVED_FINES = RejectSpec(
    source_file=FILE_NAMES[FLAT_FINES],
    reason="plate matches no registered vehicle",
    detail="fine {} on plate {}",
    detail_columns=("fine_no", "plate_no"),
)

_CHILD_NAMES = {"parent_key": "fine_isn", "occurrence_index": "seq_no"}


def convert_fines(rows: DataFrame) -> DataFrame:
    """Drop unnumbered fines, parse dates (null if invalid) and apply the target column names."""
    return (
        rows.dropna(subset=["fine_no"])
        .withColumn("offence_date", parse_numeric_date("offence_yyyymmdd"))
        .withColumnsRenamed({"isn": "source_isn", "status": "status_code"})
        .drop("offence_yyyymmdd")
    )


def shared_fine_numbers(rows: DataFrame) -> DataFrame:
    """Find numbers shared by several fines, with min and max ISN. Duplicate rows have no effect."""
    with_fine_no = rows.dropna(subset=["fine_no"])
    return aggregate_having(
        with_fine_no,
        ["fine_no"],
        "first_isn < last_isn",
        first_isn=F.min("isn"),
        last_isn=F.max("isn"),
    )


def decode_status(fines: DataFrame, codes: DataFrame) -> DataFrame:
    return decode(fines, codes, "FINE_STATUS", "status_code", into="status")


def resolve_vehicles(
    fines: DataFrame,
    plates: DataFrame,
    also: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Look up each fine's plate in ``plates`` and append ``vin`` and the columns in ``also``.

    Fines reference plates, not vehicles. Only loaded plates match, and the lowest VIN breaks ties.
    """
    return resolve_reference(
        fines, plates, ["plate_no"], ["vin", *also], ["source_isn"], hot_keys
    )


def build_unresolved_fine_rejects(fines: DataFrame) -> DataFrame:
    """Build reject records for fines with no matching vehicle. These fines are still loaded."""
    return build_warning_rejects(fines, F.isnull("vin"), UNRESOLVED_FINES)


def build_traffic_fine(
    rows: DataFrame,
    plates: DataFrame,
    codes: DataFrame,
    hot_plates: HotKeys | None = None,
) -> DataFrame:
    """Build the ``traffic_fine`` rows. The input must already have a ``fine_id`` column."""
    resolved = resolve_vehicles(convert_fines(rows), plates, ["vehicle_id"], hot_plates)
    return decode_status(resolved, codes)


def decode_offences(rows: DataFrame, codes: DataFrame) -> DataFrame:
    offences = rows.withColumnsRenamed(_CHILD_NAMES)
    return decode(offences, codes, "OFFENCE", "offence_code", into="offence_desc")


def build_fine_offence(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Drop offences with a null code, decode the rest and apply the target column names."""
    return decode_offences(rows.dropna(subset=["offence_code"]), codes)


def convert_payments(rows: DataFrame) -> DataFrame:
    """Parse payment dates (null if invalid) and apply the target column names."""
    parsed = rows.withColumn("paid_date", parse_numeric_date("paid_yyyymmdd")).drop(
        "paid_yyyymmdd"
    )
    return parsed.withColumnsRenamed({**_CHILD_NAMES, "payment_method": "method_code"})


def build_fine_payment(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Convert payments and decode their payment method."""
    return decode(
        convert_payments(rows), codes, "PAY_METHOD", "method_code", into="method"
    )


def build_migration_reject(
    plate_candidates: DataFrame, fine_rows: DataFrame, limit: int = PLATE_LIMIT
) -> DataFrame:
    """Union the surplus plate and unresolved fine rejects. ``fine_rows`` may contain duplicates."""
    plates, plate_rejects = build_vehicle_plate(plate_candidates, limit)
    fines = (
        convert_fines(fine_rows).select("source_isn", "fine_no", "plate_no").distinct()
    )
    return union_rejects(
        plate_rejects, build_unresolved_fine_rejects(resolve_vehicles(fines, plates))
    )
