"""The search index as a stack of small segments.

A refresh tokenises only incidents that are new or have changed and writes them
as a segment of its own. Their earlier versions, and incidents that are gone,
are noted as deleted beside the segments that hold them. When ``FANOUT``
segments of one level have come together, they are merged into one of the next
level without what was deleted. So each document is rewritten a few times over
the life of the index, not at every refresh.

The list of segments and deletions is replaced in one write at the end; until
then readers see the index as it was, also if a refresh fails halfway.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsight.operators import search
from runsight.plans.store import MonitorStore
from runsight.plans.workspace import written

FANOUT = 4
STATE = "index_state"
#: A row without an incident stands for a segment; with one, for its deletion from that segment.
STATE_SCHEMA = "segment int, level int, incident_id string"
POSTING_COLUMNS = ["term", "incident_id", "tf", "doc_length"]


class SegmentedIndex:
    """The index of one store; one writer at a time."""

    def __init__(self, store: MonitorStore):
        self.store = store
        self.spark = store.spark

    def _path(self, part: str, segment: int) -> str:
        return f"{self.store.path(f'index_{part}')}/segment={segment}"

    def _state(self) -> tuple[dict[int, int], DataFrame]:
        """The level of each segment, and the deletions."""
        state = self.store.read(STATE)
        if state is None:
            state = self.spark.createDataFrame([], STATE_SCHEMA)
        levels = {r["segment"]: r["level"] for r in state.filter("incident_id is null").collect()}
        return levels, state.filter("incident_id is not null").select("segment", "incident_id")

    def _live(self, part: str, segments: list[int], deleted: DataFrame) -> DataFrame:
        """The rows of some segments without those of deleted incidents, with their ``segment``."""
        reader = self.spark.read.option("basePath", self.store.path(f"index_{part}"))
        rows = reader.parquet(*[self._path(part, s) for s in segments])
        return rows.join(deleted, ["segment", "incident_id"], "left_anti")

    def segments(self) -> dict[int, int]:
        """The level of each segment."""
        return self._state()[0]

    def postings(self) -> DataFrame:
        """All postings: one row per term and incident."""
        levels, deleted = self._state()
        return self._live("postings", list(levels), deleted).select(*POSTING_COLUMNS)

    def documents(self) -> DataFrame:
        """The indexed incidents with their returnable columns."""
        levels, deleted = self._state()
        return self._live("documents", list(levels), deleted).drop("segment")

    def _changes(self, incidents: DataFrame, levels: dict[int, int], deleted: DataFrame, statements: DataFrame | None) -> DataFrame:
        """Incidents to index (``fresh``), and those to delete from the ``segment`` that holds them."""
        current = incidents.filter("incident_summary is not null").select("incident_id", "query_id", search.version_of_row().alias("version"))
        stored = self.spark.createDataFrame([], "incident_id string, query_id string, segment int, version long")
        if levels:
            stored = self._live("documents", list(levels), deleted).select("incident_id", "query_id", "segment", "version")
        if statements is not None:
            current, stored = (rows.join(statements.select("query_id").distinct(), "query_id", "left_semi") for rows in (current, stored))
        both = current.drop("query_id").join(stored.drop("query_id").withColumnRenamed("version", "before"), "incident_id", "full")
        changed = both.filter(~F.col("version").eqNullSafe(F.col("before")))
        return written(changed.select("incident_id", "segment", F.col("version").isNotNull().alias("fresh")), "index-changes")

    def _write(self, segment: int, documents: DataFrame, postings: DataFrame | None = None) -> None:
        documents.write.parquet(self._path("documents", segment))
        if postings is None:
            postings = search.postings(self.spark.read.parquet(self._path("documents", segment)))
        postings.select(*POSTING_COLUMNS).write.parquet(self._path("postings", segment))

    def refresh(self, incidents: DataFrame, statements: DataFrame | None = None) -> DataFrame:
        """Bring the index up to date with ``incidents`` and return its postings; they equal those of a new index.

        With ``statements`` (``query_id``) only the incidents of these can have
        changed, and others are not compared.
        """
        levels, deleted = self._state()
        changes = self._changes(incidents, levels, deleted, statements)
        if levels and changes.isEmpty():
            return self.postings()
        # Also past the segments of a refresh that did not finish.
        following = max([-1, *map(int, self.store.parts("index_documents"))]) + 1
        fresh = changes.filter("fresh").select("incident_id")
        self._write(following, search.documents(incidents.join(fresh, "incident_id", "left_semi")))
        deleted = deleted.unionByName(changes.filter("segment is not null").select("segment", "incident_id"))
        levels[following] = 0
        while full := [level for level, n in Counter(levels.values()).items() if n >= FANOUT]:
            merged = [s for s, level in levels.items() if level == full[0]]
            following += 1
            self._write(following, *(self._live(part, merged, deleted).drop("segment") for part in ("documents", "postings")))
            levels = {s: level for s, level in levels.items() if s not in merged} | {following: full[0] + 1}
        rows = self.spark.createDataFrame([(s, level, None) for s, level in levels.items()], STATE_SCHEMA)
        noted = deleted.filter(F.col("segment").isin(*levels)).select("segment", F.lit(None).cast("int").alias("level"), "incident_id")
        self.store.overwrite(STATE, rows.unionByName(noted).coalesce(1))
        return self.postings()
