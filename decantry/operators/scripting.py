"""Run user-defined Python on each row, for logic that cannot be written as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

RowScript = Callable[[dict[str, Any]], Mapping[str, Any]]

# Python types allowed for each Spark type. Arrow alone would silently truncate 1.5 to integer 1.
_PYTHON_TYPES = {
    "boolean": (bool,),
    "byte": (int,),
    "short": (int,),
    "integer": (int,),
    "long": (int,),
    "float": (float, int),
    "double": (float, int),
    "decimal": (Decimal, int),
    "string": (str,),
    "binary": (bytes, bytearray),
    "date": (date,),
    "timestamp": (datetime,),
    "timestamp_ntz": (datetime,),
}


def derive_columns(
    df: DataFrame, script: RowScript, input_cols: Sequence[str], output_ddl: str
) -> DataFrame:
    """Append the columns declared in ``output_ddl`` by running ``script`` on each row.

    The script takes a dict of ``input_cols`` and must return a dict that exactly matches the output
    schema, or the job fails. Only the input columns are sent to Python, in Arrow batches.
    """
    schema = StructType.fromDDL(output_ddl)
    if conflicts := set(schema.names) & set(df.columns):
        raise ValueError(f"the outputs {sorted(conflicts)} are already columns")
    arrow_type = to_arrow_type(schema)
    allowed_types = {
        field.name: _PYTHON_TYPES.get(field.dataType.typeName()) for field in schema
    }

    def validate_result(result):
        if not isinstance(result, Mapping) or result.keys() != allowed_types.keys():
            raise TypeError(
                f"the script must return exactly {list(allowed_types)}, not {result!r}"
            )
        for name, value in result.items():
            if (
                value is not None
                and allowed_types[name]
                and type(value) not in allowed_types[name]
            ):
                raise TypeError(
                    f"output {name} is declared otherwise and cannot hold {value!r}"
                )
        return dict(result)

    def run_script(batch):
        return pa.array(
            [validate_result(script(row)) for row in batch.to_pylist()], arrow_type
        )

    derived = F.arrow_udf(run_script, schema)(F.struct(*input_cols))
    return df.withColumn("_derived", derived).select(*df.columns, "_derived.*")
