"""Lazy building blocks of a load: pages, records, sightings, observations, views.

``Warehouse`` wraps one folder of landed tables and hands out DataFrames; it
runs nothing itself except reading which snapshots exist (a handful of values),
so that snapshot filters are literals pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow import spec
from faunaflow.operators import flatten, joins, records, views
from faunaflow.sources import pages as P


class Warehouse:
    """Inputs of one download folder (``api_pages``, ``fetch_log``, ...); ``pages`` stand in for its pages."""

    def __init__(self, spark: SparkSession, data_dir: str, snapshot: str | None = None, tz: str = spec.DEFAULT_TZ, pages: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tz = tz
        self.all_pages = P.read_pages(spark, data_dir) if pages is None else pages
        self._snapshot = snapshot
        self._previous: str | None = None
        self._resolved = snapshot is not None
        self._extra: dict[tuple[str, str], tuple[DataFrame, int]] = {}

    def _resolve(self) -> None:
        if not self._resolved:
            self._snapshot, self._previous = P.snapshots(self.all_pages)
            self._resolved = True

    @property
    def latest(self) -> str:
        """The snapshot loaded (the latest download unless one was given)."""
        self._resolve()
        assert self._snapshot is not None
        return self._snapshot

    @property
    def previous(self) -> str | None:
        """The download before the latest one (None when there is only one)."""
        if self._previous is None:
            rows = (
                self.all_pages.select("snapshot").where(F.col("snapshot") < F.lit(self.latest)).agg(F.max("snapshot")).collect()
            )
            self._previous = rows[0][0]
        return self._previous

    def table(self, name: str) -> DataFrame:
        return P.read_table(self.spark, self.data_dir, name)

    def pages(
        self,
        tables: Sequence[str] | None = None,
        exclude: Sequence[str] | None = None,
        snapshot: str | None = None,
        copies: str = "last",
    ) -> DataFrame:
        """Pages of a snapshot (default: latest), one copy per chain page.

        ``copies``: 'last' (the restarted run's copy), 'first', or 'all'.
        """
        snap = self.latest if snapshot is None else snapshot
        sel = P.select_pages(self.all_pages, snap, tables, exclude)
        kept = sel if copies == "all" else P.drop_pages(sel, *self._extra_copies(snap, copies))
        return P.spread_for_parsing(kept)

    def _extra_copies(self, snapshot: str, keep: str) -> tuple[DataFrame, int]:
        """Page ids of the copies to drop in one snapshot, and their number (counted once)."""
        if (snapshot, keep) not in self._extra:
            # narrow (one id column): kept in the cache for the later anti-joins
            extra = P.extra_copies(P.select_pages(self.all_pages, snapshot), keep).persist(StorageLevel.MEMORY_AND_DISK)
            self._extra[(snapshot, keep)] = (extra, extra.count())
        return self._extra[(snapshot, keep)]

    def records(self, table: str, snapshot: str | None = None, carry: Sequence[str] = ("page_id", "table_name")) -> DataFrame:
        """Records of one dimension table (page_id, table_name, pos, rec)."""
        return records.dimension_records(self.pages([table], snapshot=snapshot), carry)

    def purged(self, table: str, snapshot: str | None = None) -> DataFrame:
        """Records of a dimension after removing every repeated id (places, species)."""
        recs = self.records(table, snapshot)
        if table in spec.PURGED_TABLES:
            recs = records.purge_repeated(recs, F.col("rec")["id"])
        return recs

    def admin_units(self, snapshot: str | None = None) -> DataFrame:
        """Municipalities with blank codes defaulted to '0'."""
        recs = self.records("local_admin_units", snapshot)
        return recs.withColumn("rec", records.blank_code_default(F.col("rec")))

    def sightings(
        self, carry: Sequence[str] = ("page_id",), snapshot: str | None = None, keep_observers: bool = False,
        members: Sequence[str] | None = None,
    ) -> DataFrame:
        """Flattened sightings (stand-alone and in forms) with merged observers, or only ``members`` of them."""
        return flatten.sightings(self.pages([spec.OBSERVATIONS], snapshot=snapshot), carry, keep_observers, members)

    def observations(
        self, carry: Sequence[str] = ("page_id",), snapshot: str | None = None, compat: bool = True, positions: bool = True
    ) -> DataFrame:
        """The 73-column observations table (positions in front with ``positions``)."""
        return flatten.observations(
            self.pages([spec.OBSERVATIONS], snapshot=snapshot), carry, self.tz, compat, positions
        )

    def species_view(self) -> DataFrame:
        return views.v_species(self.purged("species"))

    def places_view(self) -> DataFrame:
        return views.v_places(self.purged("places"), self.admin_units(), self.records("territorial_units"))

    def observations_view(self, positions: bool = False) -> DataFrame:
        """Observations left joined to the species and places views.

        Each view is broadcast when its row count is within the session's bound
        (``joins.broadcast_if_small``), so the observations are joined where
        they are built; a larger view is joined with a shuffle.
        """
        return views.v_observations(
            self.observations(positions=positions),
            joins.broadcast_if_small(views.matchable(self.species_view(), "species_id")),
            joins.broadcast_if_small(views.matchable(self.places_view(), "places_id")),
        )

    def simple_view(self) -> DataFrame:
        return views.v_observations_simple(self.observations_view())
