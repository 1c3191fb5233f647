"""Keeps the stored zone tables up to date by changes instead of building them again.

Each zone table is partitioned by load and by part, a hash of its key (email or
serial).  A change writes its rows as a new load.  Only where rows have to go is
a part rewritten, without them; all other files stay as they are.

All files are written before any table name shows them, so a run that fails
while it computes leaves the tables as they were.

A table's name is a view of its declared columns; load and part are columns of
the table behind it, ``<name>_parts``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake import schemas
from consentlake.operators.skew import heavy_keys
from consentlake.plans import zones
from consentlake.sources import landing_lines as L
from consentlake.sources.tables import drop_relation, read_landing_table, register_external_table, write_parquet
from consentlake.workspace import new_run_id, run_folder

#: Parts of each zone table: what a removed row makes a change rewrite.
PARTS = 32
#: Each zone table's columns and the one whose hash decides a row's part.
LAYOUT = {
    "customer_trusted": (schemas.CUSTOMER_LANDING, "email"),
    "accelerometer_trusted": (schemas.ACCELEROMETER_TRUSTED, "user"),
    "customers_curated": (
        T.StructType([schemas.CUSTOMER_LANDING[c] for c in schemas.CUSTOMERS_CURATED_COLUMNS]), "email"),
    "step_trainer_trusted": (schemas.STEP_TRAINER_SCHEMA, "serialNumber"),
    "machine_learning_curated": (schemas.MACHINE_LEARNING_CURATED, "step_trainer_serialNumber"),
}


def _in(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``keys`` (or not, with left_anti); NULL equals NULL."""
    wanted = keys.toDF("__key")
    return rows.join(wanted, F.col(f"`{key}`").eqNullSafe(F.col("__key")), how)


@dataclass
class ZoneTable:
    """A stored zone table and the change prepared for it."""

    spark: SparkSession
    name: str
    location: str
    rewritten: tuple[int, ...] = ()
    loads: tuple[str, ...] = ()
    #: Folders with rows that the table no longer shows, for the owner of the storage to delete.
    retired: tuple[str, ...] = ()

    @property
    def parts_name(self) -> str:
        return f"{self.name}_parts"

    @property
    def columns(self) -> list[str]:
        return LAYOUT[self.name][0].fieldNames()

    def create(self) -> ZoneTable:
        """Registers the table without rows."""
        schema = T.StructType([*LAYOUT[self.name][0], T.StructField("load", T.StringType()), T.StructField("part", T.IntegerType())])
        write_parquet(self.spark.createDataFrame([], schema), self.location, ["load", "part"])
        register_external_table(self.spark, self.parts_name, schema, self.location, partitioned_by=["load", "part"])
        drop_relation(self.spark, self.name)
        shown = ", ".join(f"`{c}`" for c in self.columns)
        self.spark.sql(f"CREATE VIEW `{self.name}` AS SELECT {shown} FROM `{self.parts_name}`")
        return self

    def _stored(self, parts: Column) -> DataFrame:
        return self.spark.table(self.parts_name).where(parts)

    def _load(self, load: str) -> DataFrame:
        schema = T.StructType([*LAYOUT[self.name][0], T.StructField("part", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(f"{self.location}/load={load}")

    def _write(self, rows: DataFrame) -> str:
        load = new_run_id()
        part = F.pmod(F.xxhash64(F.col(f"`{LAYOUT[self.name][1]}`")), F.lit(PARTS)).cast("int")
        # Brings each part's rows together, so that a load has few files; large parts are split.
        rows = rows.select(*self.columns, part.alias("part")).hint("rebalance", F.col("part"))
        write_parquet(rows, f"{self.location}/load={load}", ["part"])
        self.loads += (load,)
        return load

    @property
    def before(self) -> DataFrame:
        return self._stored(F.lit(True)).select(self.columns)

    @property
    def added(self) -> DataFrame:
        """The rows that the change brings, repeats kept."""
        return self._load(self.loads[0]).select(self.columns)

    @property
    def after(self) -> DataFrame:
        """The table as it will be once the change is shown."""
        kept = self._stored(~F.col("part").isin(*self.rewritten)) if self.rewritten else self._stored(F.lit(True))
        return reduce(DataFrame.unionByName, [self._load(x).select(self.columns) for x in self.loads], kept.select(self.columns))

    def prepare(self, fresh: DataFrame, gone: DataFrame | None = None) -> ZoneTable:
        """Writes the rows to add, and the parts that lose the rows of the keys ``gone`` without them."""
        self._write(fresh)
        if gone is None:
            return self
        self.gone = gone
        stored = self._stored(F.lit(True))
        # At most PARTS numbers.
        self.rewritten = tuple(r.part for r in _in(stored, gone, LAYOUT[self.name][1]).select("part").distinct().collect())
        if self.rewritten:
            self._write(_in(self._stored(F.col("part").isin(*self.rewritten)), gone, LAYOUT[self.name][1], "left_anti"))
        return self

    def summary(self) -> DataFrame:
        """Rows before and after, and how many copies of distinct rows came and went."""
        signed = self.added.withColumn("__n", F.lit(1))
        if self.rewritten:
            lost = _in(self._stored(F.col("part").isin(*self.rewritten)), self.gone, LAYOUT[self.name][1])
            signed = signed.unionByName(lost.select(*self.columns, F.lit(-1).alias("__n")))
        net = signed.groupBy(*self.columns).agg(F.sum("__n").alias("n")).agg(
            F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)).alias("rows_added"),
            F.coalesce(-F.sum(F.least("n", F.lit(0))), F.lit(0)).alias("rows_removed"))
        return net.select(
            F.lit(self.name).alias("table_name"), self.before.agg(F.count("*")).scalar().alias("rows_before"),
            "rows_added", "rows_removed", self.after.agg(F.count("*")).scalar().alias("rows_after"))

    def show(self) -> None:
        """Points the table at the prepared files; those no longer shown stay on storage, see ``retired``."""
        old = [r.partition for r in self.spark.sql(f"SHOW PARTITIONS `{self.parts_name}`").collect()]
        specs = [dict(x.split("=", 1) for x in p.split("/")) for p in old]
        drop = [s for s in specs if int(s["part"]) in self.rewritten]
        add = [{"load": x, "part": r.part} for x in self.loads for r in self._load(x).select("part").distinct().collect()]

        def clauses(found: list[dict]) -> list[str]:
            return [f"PARTITION (load='{s['load']}', part={s['part']})" for s in found]

        if add:
            self.spark.sql(f"ALTER TABLE `{self.parts_name}` ADD {' '.join(clauses(add))}")
        if drop:
            self.spark.sql(f"ALTER TABLE `{self.parts_name}` DROP {', '.join(clauses(drop))}")
        self.spark.catalog.refreshTable(self.parts_name)
        self.retired += tuple(f"{self.location}/load={s['load']}/part={s['part']}" for s in drop)
        self.rewritten, self.loads = (), ()


def create_zones(spark: SparkSession, root: str) -> dict[str, ZoneTable]:
    """The five zone tables, registered by name and still empty."""
    return {name: ZoneTable(spark, name, f"{root}/{name}").create() for name in LAYOUT}


def change_zones(
    tables: dict[str, ZoneTable],
    people: DataFrame,
    landed: tuple[DataFrame, DataFrame],
    new: tuple[DataFrame, DataFrame],
    work: str,
) -> DataFrame:
    """Brings the zone tables to what a build from ``people`` and all readings gives.

    ``people`` are the trusted customers as they shall be, one row per email;
    those missing from it leave all tables.  ``landed`` are the phone and device
    readings that the tables rest on, ``new`` those to add.  Readings are only
    looked up for people and serials whose ownership changed.  Returns per table
    the rows before, added, removed and after.
    """
    customers, phones, curated, steps, training = (tables[name] for name in LAYOUT)
    spark = customers.spark

    def stage(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    people = stage(people.select(customers.columns), "people")
    known = customers.before
    customers.prepare(people.subtract(known), stage(known.subtract(people).select("email"), "replaced"))

    emails, known_emails = people.select("email").dropna(), known.select("email").dropna()
    hot_users = heavy_keys(landed[0].unionByName(new[0]), "user")
    hot_serials = heavy_keys(landed[1].unionByName(new[1]), "serialNumber")
    backfilled = zones.accelerometer_trusted(landed[0], emails.subtract(known_emails), hot_users)
    phones.prepare(
        backfilled.unionByName(zones.accelerometer_trusted(new[0], people, hot_users)),
        stage(known_emails.subtract(emails), "left"))

    # Who had readings keeps them, unless the person left.
    heard = curated.before.select("email").union(phones.added.select("user")).distinct()
    owners = stage(zones.customers_curated(people, heard.toDF("user")), "owners")
    known_owners = curated.before
    curated.prepare(owners.subtract(known_owners), stage(known_owners.subtract(owners).select("email"), "replaced_owners"))

    pairs, known_pairs = owners.select("email", "serialNumber"), known_owners.select("email", "serialNumber")
    serials = stage(
        pairs.subtract(known_pairs).union(known_pairs.subtract(pairs)).select("serialNumber").dropna().distinct(), "serials")
    again = _in(landed[1].unionByName(new[1]), serials, "serialNumber")
    more = _in(new[1], serials, "serialNumber", "left_anti")
    steps.prepare(zones.step_trainer_trusted(again.unionByName(more), owners, "inner", hot_serials), serials)

    # Added device readings meet all phone readings; those that stay meet the added ones only.
    stay = _in(steps.before, serials, "serialNumber", "left_anti")
    training.prepare(
        zones.machine_learning_curated(steps.added, phones.after, owners, hot_users).unionByName(
            zones.machine_learning_curated(stay, phones.added, owners, hot_users)), serials)

    done = stage(reduce(DataFrame.unionByName, [t.summary() for t in tables.values()]), "summary")
    for table in tables.values():
        table.show()
    return done


def take_in_files(
    tables: dict[str, ZoneTable], lines: DataFrame, landed: tuple[DataFrame, DataFrame], taken_path: str, work: str
) -> DataFrame:
    """Adds the records of landing files to the zone tables, each file once.

    ``taken_path`` lists the files taken in so far; lines of those are passed over.
    """
    spark = lines.sparkSession
    taken = spark.read.schema("file_name string").parquet(taken_path)
    write_parquet(lines.select("file_name").distinct().subtract(taken), f"{work}/files")
    files = spark.read.schema("file_name string").parquet(f"{work}/files")
    lines = lines.join(files, "file_name", "left_semi")
    records = L.parse_customer_json(lines).select(schemas.CUSTOMER_LANDING.fieldNames())
    people = zones.customer_trusted(tables["customer_trusted"].before.unionByName(records))
    readings = []
    for source, schema in (("accelerometer", schemas.ACCELEROMETER_LANDING), ("step_trainer", schemas.STEP_TRAINER_LANDING)):
        write_parquet(L.parse_json_lines(lines, source).select(schema.fieldNames()), f"{work}/{source}")
        readings.append(spark.read.schema(schema).parquet(f"{work}/{source}"))
    done = change_zones(tables, people, landed, tuple(readings), f"{work}/change")
    write_parquet(files, taken_path, mode="append")
    return done


def purge_people(tables: dict[str, ZoneTable], landed: tuple[DataFrame, DataFrame], emails: DataFrame, work: str) -> DataFrame:
    """Removes the people of ``emails`` (column email) from all zone tables; returns what changed.

    Device readings of a shared serial stay while another curated owner remains,
    once per owner left.  Only parts that hold affected rows are rewritten.  The
    old ones stay readable until the owner of the storage deletes the folders in
    each table's ``retired`` and the folder ``work``.
    """
    people = tables["customer_trusted"].before.join(emails.select("email"), "email", "left_anti")
    return change_zones(tables, people, landed, tuple(df.limit(0) for df in landed), work)


def backfill_readings(trusted: ZoneTable, known: DataFrame, merged: DataFrame, accelerometer_landing: DataFrame) -> DataFrame:
    """Adds all readings of people who are trusted only since the merge to the trusted readings; returns the added rows.

    With ``merged`` as the known customers nobody is new, so nothing is added
    again.  :func:`change_zones` does the same for all zone tables at once.
    """
    new = merged.select("email").dropna().join(known.select("email"), "email", "left_anti")
    trusted.prepare(zones.accelerometer_trusted(accelerometer_landing, new, heavy_keys(accelerometer_landing, "user")))
    added = trusted.added
    trusted.show()
    return added


def build_zones(spark: SparkSession, landing: tuple[DataFrame, DataFrame, DataFrame], root: str) -> dict[str, ZoneTable]:
    """Zone tables that can be changed later, filled from the landing tables."""
    tables = create_zones(spark, f"{root}/zones")
    customers, phones, curated, steps, training = (tables[name] for name in LAYOUT)
    hot_users, hot_serials = heavy_keys(landing[1], "user"), heavy_keys(landing[2], "serialNumber")
    people = customers.prepare(zones.customer_trusted(landing[0])).added
    readings = phones.prepare(zones.accelerometer_trusted(landing[1], people, hot_users)).added
    owners = curated.prepare(zones.customers_curated(people, readings)).added
    steps.prepare(zones.step_trainer_trusted(landing[2], owners, "inner", hot_serials))
    training.prepare(zones.machine_learning_curated(steps.added, readings, owners, hot_users))
    for table in tables.values():
        table.show()
    return tables


# -- jobs over a folder of landing tables ------------------------------------------------


def refresh_zones_with_new_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the zone tables, then takes in the files that landed since, and reports what changed."""
    landing = zones.landing_tables(spark, tables_dir)
    root = run_folder(spark, "refresh_zones", tables_dir)
    tables = build_zones(spark, landing, root)
    write_parquet(spark.createDataFrame([], "file_name string"), f"{root}/taken_files")
    lines = read_landing_table(spark, tables_dir, "landing_lines")
    return take_in_files(tables, lines, landing[1:], f"{root}/taken_files", f"{root}/new_files")
