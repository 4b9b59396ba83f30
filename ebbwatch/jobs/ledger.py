"""Invoice line ledger for the month close: an initial load plus all exports ingested since."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.jobs.billing import ExportStore
from ebbwatch.operators import billing
from ebbwatch.operators.tenants import TenantInputs, validate_and_union_inputs
from ebbwatch.schemas import OPTIONAL_SALES_FIELDS, SALES_FIELDS
from ebbwatch.sources.folders import to_run_number
from ebbwatch.sources.versioned import AppendTable

logger = logging.getLogger(__name__)

LINE_SCHEMA = f"tenant string, {SALES_FIELDS}"


class Ledger:
    """Append-only store of invoice lines that ingests each landed file's accepted records once.

    Loads are versioned by run time, so the ledger can be read as of any run, and a restarted run
    reads the same snapshot as its first attempt. Stored data is immutable: a credit or correction
    is appended as another line of its bill.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._opening = AppendTable(spark, f"{folder}/opening", LINE_SCHEMA)
        self._exports = ExportStore(spark, folder)

    def open(self, inputs: TenantInputs) -> None:
        """Initialize the ledger with historical invoice lines. Raises if already initialized."""
        lines = validate_and_union_inputs(
            inputs, SALES_FIELDS, "invoice lines", OPTIONAL_SALES_FIELDS
        )
        if self._opening.loads():
            raise FileExistsError(
                f"the ledger in {self.folder} has been opened already"
            )
        self._opening.write(0, lines)

    def add_files(self, files: DataFrame, run_time: datetime) -> None:
        """Ingest the exports in the landed ``files`` that are not yet in the ledger.

        Files are deduplicated by tenant, name and content; all other duplicate lines are kept.
        A run ingests only once, so files that land between attempts are deferred to the next run.
        """
        self._require_open()
        validated_files = billing.validate_files(files)
        load = to_run_number(run_time)
        loads = self._loads()
        if load in loads:
            logger.info("the ledger already holds the files of the run of %s", run_time)
        elif loads and load < loads[-1]:
            raise ValueError(f"the ledger holds files of a run later than {run_time}")
        else:
            self._exports.add(load, validated_files)

    def lines(self, as_of: datetime | None = None) -> DataFrame:
        """Return all lines, or the snapshot up to and including the run at ``as_of``."""
        return self._with_opening(
            self._loads(None if as_of is None else to_run_number(as_of) + 1)
        )

    def lines_before(self, run_time: datetime) -> DataFrame:
        """Return the ledger snapshot from before the given run."""
        return self._with_opening(self._loads(to_run_number(run_time)))

    def added_by(self, run_time: datetime) -> DataFrame:
        """Return the lines ingested by the given run."""
        return self._accepted(
            [load for load in self._loads() if load == to_run_number(run_time)]
        )

    def quarantine(self) -> DataFrame:
        """Return rejected records of all ingested files, with line number, raw text and reason."""
        return billing.rejected_records(self._exports.records.read())

    def _loads(self, before: int | None = None) -> list[int]:
        return self._exports.records.loads(before)

    def _accepted(self, loads: list[int]) -> DataFrame:
        records = billing.accepted_records(self._exports.records.read_loads(loads))
        return records.to(StructType.fromDDL(LINE_SCHEMA))

    def _with_opening(self, loads: list[int]) -> DataFrame:
        self._require_open()
        return self._opening.read().union(self._accepted(loads))

    def _require_open(self) -> None:
        if not self._opening.loads():
            raise FileNotFoundError(f"no ledger has been opened in {self.folder}")
