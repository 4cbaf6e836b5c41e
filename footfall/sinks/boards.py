"""Sink for published rankings and their changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ranking import compute_changelog
from footfall.sinks.tables import SEED_BATCH, BatchTable, KeyedTable

RANKING_SCHEMA = "window_end bigint, item_id bigint, cnt bigint, row_num bigint"
CHANGELOG_SCHEMA = f"is_add boolean, {RANKING_SCHEMA}"

_RANK_KEYS = ["window_end", "row_num"]


class RankingSink:
    """A sink with two tables: ``changelog`` for all revisions, ``ranking`` for the current state.

    Consumers can reconstruct the ranking by applying each changelog batch, retractions first.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.changelog = BatchTable(spark, f"{output_dir}/changelog", CHANGELOG_SCHEMA)
        self._places = KeyedTable(
            spark, f"{output_dir}/ranking", CHANGELOG_SCHEMA, _RANK_KEYS
        )

    def read(
        self, before: int | None = None, windows: DataFrame | None = None
    ) -> DataFrame:
        """Read the ranking, optionally as it was ``before`` a batch or filtered to ``windows``."""
        matching = None if windows is None else windows.select("window_end")
        return self._places.read(before, matching).filter("is_add").drop("is_add")

    def seed(self, ranking: DataFrame) -> None:
        """Initialize the sink with a ranking consumers already have. No-op if already seeded."""
        self._places.upsert(ranking.withColumn("is_add", F.lit(True)), SEED_BATCH)

    def add(self, ranking: DataFrame, batch_id: int) -> bool:
        """Publish new windows without reading existing ones. Return False for a replayed batch."""
        self.changelog.commit(ranking.withColumn("is_add", F.lit(True)), batch_id)
        return self._places.upsert(self.changelog.read([batch_id]), batch_id)

    def revise(self, ranking: DataFrame, batch_id: int) -> bool:
        """Replace the windows present in ``ranking``. Return False for a replayed batch."""
        previous_ranking = self.read(before=batch_id, windows=ranking)
        self.changelog.commit(compute_changelog(previous_ranking, ranking), batch_id)
        return self.apply(batch_id)

    def apply(self, batch_id: int) -> bool:
        """Apply a changelog batch to the ranking. Return False if it was already applied."""
        latest_changes = (
            self.changelog.read([batch_id])
            .groupBy(*_RANK_KEYS)
            .agg(
                *(
                    F.max_by(name, "is_add").alias(name)
                    for name in ("is_add", "item_id", "cnt")
                )
            )
        )
        return self._places.upsert(latest_changes, batch_id)
