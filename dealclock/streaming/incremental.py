"""Incremental maintenance of the deal tables as new batches of source rows arrive.

* `CurrentDeals` keeps the latest snapshot of each deal of each batch; the
  latest of those is the current state, whatever the order of batches.
* `DealFactsRefresher` recomputes deal facts only for deals touched by a batch --
  a new snapshot, or a new entry on a task linked to the deal.  Each batch's
  facts lie in a folder of their own and a deal's latest ones count, so after all
  batches the table equals the deal facts computed on all rows at once.

A batch that was written to its end is not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealclock.operators import extract
from dealclock.sources.schemas import SOURCE_SCHEMAS
from dealclock.streaming.batches import is_written, read_batches, write_batch

DEAL_COLUMNS = [f.name for f in SOURCE_SCHEMAS["crm_deals"].fields]


def ddl(columns: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)


class CurrentDeals:
    """Current state of all deals from batches of their snapshots, in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def apply(self, snapshots: DataFrame, batch: int | str) -> bool:
        """Add one batch; False (and no change) when it was added before."""
        if is_written(self.spark, self.folder, batch):
            return False
        write_batch(extract.current_deals(snapshots).select(*DEAL_COLUMNS), self.folder, batch)
        return True

    def current(self) -> DataFrame:
        return extract.current_deals(read_batches(self.spark, self.folder, ddl(SOURCE_SCHEMAS["crm_deals"]))).select(*DEAL_COLUMNS)


class DealFactsRefresher:
    """Deal fact table kept current from batches of new deal snapshots and time entries."""

    def __init__(self, spark: SparkSession, workdir: str, static: dict[str, DataFrame], start: str | None = None):
        self.spark = spark
        self.start = start
        self.static = static  # deal_categories, deal_stages, deal_fields, field_enums, companies, task_links
        self.workdir = workdir

    def _append(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        """Store the batch; returns all rows up to it."""
        columns = SOURCE_SCHEMAS[name]
        write_batch(rows.select(*columns.names), f"{self.workdir}/{name}", batch)
        return read_batches(self.spark, f"{self.workdir}/{name}", ddl(columns)).filter(
            F.col("batch").cast("int") <= batch).drop("batch")

    def apply(self, new_deals: DataFrame, new_entries: DataFrame, batch: int) -> bool:
        """Apply batch number `batch` (ascending); False (and no change) when it was applied before."""
        if is_written(self.spark, f"{self.workdir}/facts", batch):
            return False
        links = self.static["task_links"]
        deals_all = self._append("crm_deals", new_deals, batch)
        entries_all = self._append("time_entries", new_entries, batch)

        touched_by_entries = (new_entries.select("task_id").distinct()
                              .join(extract.single_link_tasks(links), "task_id").select("deal_id"))
        affected = new_deals.select("deal_id").unionByName(touched_by_entries).filter(
            F.col("deal_id").isNotNull()).distinct()
        affected_tasks = extract.single_link_tasks(links).join(affected, "deal_id", "left_semi").select("task_id")

        s = self.static
        recomputed = extract.deal_facts(
            deals_all.join(affected, "deal_id", "left_semi"), s["deal_categories"], s["deal_stages"],
            s["deal_fields"], s["field_enums"], s["companies"], links,
            entries_all.join(affected_tasks, "task_id", "left_semi"), start=self.start, check_keys=False,
        )
        # a touched deal that no longer qualifies has no facts from this batch on
        facts = recomputed.select("deal_id", F.struct(*extract.DEAL_FACT_COLUMNS).alias("facts"))
        write_batch(affected.join(facts, "deal_id", "left"), f"{self.workdir}/facts", batch)
        return True

    def current(self) -> DataFrame:
        """Facts of every deal as of the last batch that touched it; read from the batches' own files."""
        facts = self.spark.read.parquet(f"{self.workdir}/facts")
        return facts.groupBy("deal_id").agg(F.max_by("facts", F.col("batch").cast("int")).alias("facts")).filter(
            "facts is not null").select("facts.*")
