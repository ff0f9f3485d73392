"""Read a job's input tables in raw, deduplicated, trimmed or fully cleaned form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from decantry.functions.classify import TextRule
from decantry.functions.text import blank_to_null
from decantry.operators.copies import drop_exact_duplicates
from decantry.operators.projection import convert_columns
from decantry.plans.schemas import CODE_LOOKUP, POWERTRAIN_TYPE
from decantry.sources.records import scan_records
from decantry.spec import TableSpec


def trim_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim spaces from every text column and convert empty strings to null."""
    return convert_columns(df, spec.text_columns, blank_to_null)


@dataclass(frozen=True)
class SourceCatalog:
    """Source tables read from ``<folder>/<name>.parquet``, unless overridden in ``given``.

    ``fuel_rules`` overrides the default fuel text rules for the load and all downstream steps.
    """

    spark: SparkSession
    folder: str
    given: Mapping[TableSpec, DataFrame] = field(default_factory=dict)
    free_of_copies: frozenset[TableSpec] = frozenset()
    fuel_rules: Sequence[TextRule] | None = None

    def replacing(
        self, overrides: Mapping[TableSpec, DataFrame], copies: bool = True
    ) -> SourceCatalog:
        """Return a catalog with table overrides. ``copies=False`` skips their dedup shuffle."""
        overridden_specs = frozenset(overrides)
        deduplicated_specs = (
            self.free_of_copies - overridden_specs
            if copies
            else self.free_of_copies | overridden_specs
        )
        return replace(
            self, given={**self.given, **overrides}, free_of_copies=deduplicated_specs
        )

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def stored(self, spec: TableSpec) -> DataFrame:
        """Return the raw rows. Powertrain types are stored as a domain of the code lookup table."""
        if spec in self.given:
            return self.given[spec]
        if spec == POWERTRAIN_TYPE:
            return spec.conform(self._scan(CODE_LOOKUP).filter("domain = 'POWERTRAIN'"))
        if spec == CODE_LOOKUP:
            return self._scan(CODE_LOOKUP).filter("domain != 'POWERTRAIN'")
        return self._scan(spec)

    def once(self, spec: TableSpec, dealt_by: Sequence[str] = ()) -> DataFrame:
        """Return the rows with exact duplicates removed and values unchanged.

        Deduplication shuffles by the key, or by the subset of it in ``dealt_by``, which must have
        no hot keys. A later join on those columns then needs no additional shuffle.
        """
        df = self.stored(spec)
        if spec in self.free_of_copies:
            return df
        return drop_exact_duplicates(
            df.repartition(*dealt_by) if dealt_by else df, spec.key
        )

    def trimmed(self, spec: TableSpec) -> DataFrame:
        """Return trimmed rows without deduplicating, for operations unaffected by duplicates."""
        return trim_text(self.stored(spec), spec)

    def clean(self, spec: TableSpec, dealt_by: Sequence[str] = ()) -> DataFrame:
        """Return deduplicated, trimmed rows."""
        return trim_text(self.once(spec, dealt_by), spec)

    def _scan(self, spec: TableSpec) -> DataFrame:
        return scan_records(self.spark, self.path(spec), spec)
