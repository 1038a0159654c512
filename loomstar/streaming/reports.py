"""Reports kept current while deliveries stream in.

A report is a fact-side partial aggregate plus a finish step (see
`loomstar.plans.reports.PARTS`). Partials are additive, so a report over the
build and every later increment is the finish of the union of one partial per
committed load. After each micro-batch is applied, every committed load not yet
folded gets its partial written under its own attempt folder and recorded in a
small fold log; only logged partials are read. A load is immutable once
committed, so folding it twice is impossible and a crash between the write and
the log entry just leaves an unread folder. Late sales simply add to the partial
rows of their own day or month: nothing is dropped for lateness.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from loomstar.plans.star import Warehouse
from loomstar.sources.warehouse_store import WarehouseStore

FOLD_LOG_SCHEMA = "load_id string, path string, folded_at timestamp"


class FoldedPartials:
    """One report's partial aggregates, one per committed warehouse load."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partial: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partial = partial

    @property
    def _log(self) -> str:
        return f"{self.root}/_folded"

    def folded(self) -> dict[str, str]:
        """load_id -> partial folder, for every recorded fold (small metadata)."""
        try:
            rows = self.spark.read.schema(FOLD_LOG_SCHEMA).parquet(self._log).collect()
        except AnalysisException:
            rows = []
        return {r.load_id: r.path for r in rows}

    def fold(self, store: WarehouseStore) -> None:
        """Write and record the partial of every committed load not yet folded."""
        done = self.folded()
        for load in store.state().loads:
            if load in done:
                continue
            path = f"{self.root}/load_id={load}/attempt={uuid.uuid4().hex}"
            self.partial(store.read("fact_sales", [load])).write.parquet(path)
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            entry = self.spark.createDataFrame([(load, path, now)], FOLD_LOG_SCHEMA)
            entry.coalesce(1).write.mode("append").parquet(self._log)

    def read(self, store: WarehouseStore) -> DataFrame:
        """The union of the partials of the loads the warehouse currently publishes."""
        done = self.folded()
        paths = [done[load] for load in store.state().loads if load in done]
        if not paths:
            empty = store.read("fact_sales", [])
            return self.partial(empty)
        return self.spark.read.parquet(*paths)


def finished(partials: FoldedPartials, store: WarehouseStore, finish: Callable[[DataFrame, Warehouse], DataFrame]) -> DataFrame:
    """The report over everything published, from the folded partials."""
    return finish(partials.read(store), store.current())
