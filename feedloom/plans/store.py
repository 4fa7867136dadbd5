"""Tables and a load ledger that outlive a run: each run goes on from what the runs before it left.

A run writes the tables it changed and its ledger rows into folders of their own, which nobody reads yet. It
becomes visible by one more file in the folder ``commits``, which names the new version of each table. A run
that stops before that changes nothing, and its files are loaded by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import tables as fl_tables
from feedloom.plans.loader import LEDGER_COLUMNS, LoadRun, restart_listing
from feedloom.session import at_once, new_run_id, stash, stashes_removed
from feedloom.sources.inbox import FeedInbox

COMMIT = "run string, period date, table_name string, version long, files long, rows long, keys array<string>"


def week_of(time: Column) -> Column:
    """The Monday, in UTC, of the week that ``time`` lies in."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.date_sub(F.next_day(day, "Mon"), 7)


class TableStore:
    """The tables and the ledger under the folder ``root``. ``tables`` and ``keys`` are what the first run starts from.

    Only one run at a time may write to a folder; any number of readers may look on.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame], keys: dict[str, list[str]] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.first, self.first_keys = tables, keys or dict(fl_tables.CATALOG_KEYS)

    def commits(self) -> DataFrame:
        """One row per run and table that it changed, and one without a table for the run itself."""
        try:
            return self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT)

    def versions(self) -> DataFrame:
        """All table versions: period, table_name, version, files, rows and whether it is the current one."""
        kept = self.commits().where("table_name IS NOT NULL")
        newest = kept.groupBy("table_name").agg(F.max("version").alias("newest"))
        return (kept.join(newest, "table_name")
                .select("period", "table_name", "version", "files", "rows", (F.col("version") == F.col("newest")).alias("is_current")))

    def ledger(self) -> DataFrame:
        """The ledger rows of all runs that ended."""
        runs = [row["run"] for row in self.commits().where("table_name IS NULL").collect()]
        if not runs:
            return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(LEDGER_COLUMNS, LEDGER_TYPES)))
        return self.spark.read.parquet(*[f"{self.root}/ledger/{run}" for run in runs]).select(*LEDGER_COLUMNS)

    def _newest(self) -> dict[str, dict]:
        rows = (self.commits().where("table_name IS NOT NULL").groupBy("table_name")
                .agg(F.max_by(F.struct("run", "version", "keys"), "version").alias("own")).select("table_name", "own.*").collect())
        return {row["table_name"]: row.asDict() for row in rows}

    def _read(self, run: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/tables/{name}/{run}")

    def tables(self) -> dict[str, DataFrame]:
        """The current version of every table."""
        return self.first | {name: self._read(own["run"], name) for name, own in self._newest().items()}

    def load(self, files: DataFrame, settings: DataFrame, period=None) -> int:
        """Load those of ``files`` that the ledger doesn't record yet; returns their number.

        ``period`` is a date that is noted with the versions this run makes.
        """
        files = restart_listing(files, self.ledger())
        newest = self._newest()
        keys = self.first_keys | {name: own["keys"] for name, own in newest.items()}
        with stashes_removed(self.spark):
            run = LoadRun(FeedInbox(files, settings), self.tables(), keys)
            counts = run.outcomes.groupBy("table_name").agg(F.count("*").alias("all"), F.count_if(F.col("status") == "finished").alias("finished"))
            counts = {row["table_name"]: row for row in counts.collect()}
            if not counts:
                return 0
            run_id, changed = new_run_id(), [name for name, own in counts.items() if own["finished"]]
            # Header facts that all tables need are looked up before the tables are written side by side.
            run.table_names()
            at_once([lambda: run.ledger().write.parquet(f"{self.root}/ledger/{run_id}"),
                     *[lambda name=name: run.table_after(name).write.parquet(f"{self.root}/tables/{name}/{run_id}") for name in changed]])
            rows = [(run_id, period, name, newest.get(name, {"version": 0})["version"] + 1, counts[name]["finished"],
                     self._read(run_id, name).count(), run.keys_of(name)) for name in changed]
        # One file, so that the run's tables and ledger rows appear together.
        (self.spark.createDataFrame([(run_id, period, None, None, None, None, None), *rows], COMMIT).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/commits"))
        return sum(own["all"] for own in counts.values())

    def load_by_week(self, files: DataFrame, settings: DataFrame) -> None:
        """Load ``files`` in one run per week of their modification time, the oldest week first."""
        with stashes_removed(self.spark):
            # Laid out by week once, so that a run doesn't read the content of all other weeks.
            by_week = stash(files.withColumn("week", week_of(F.col("modification_time"))), "weeks", by="week")
            weeks = FeedInbox(by_week, settings).listed.select("week").distinct().collect()
            for week in sorted(row["week"] for row in weeks):
                self.load(by_week.where(F.col("week") == F.lit(week)).drop("week"), settings, week)


LEDGER_TYPES = ["string", "long", "timestamp", "string", "string", "string", "string", "long", "long", "long", "timestamp"]
