"""Jobs that sync each dashboard's display tables with its polled graph states."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from marketweave.model import EDGE_KEY
from marketweave.operators.dashboards import (
    POLL_ORDER,
    display_edges,
    display_nodes,
    get_latest_polls,
)
from marketweave.operators.joins import null_safe_semi_join
from marketweave.sources.states import parse_usable_states
from marketweave.storage.commits import Step
from marketweave.storage.scratch import written
from marketweave.storage.table import Table
from marketweave.streaming.base import TableJob


class DisplaySync(TableJob):
    """Maintain a table of display rows for each dashboard's latest usable poll.

    A newer state upserts its rows and deletes the dashboard's other rows. Each dashboard's current
    poll is also stored, so duplicate and out-of-order states are ignored.
    """

    columns = ("board_id", *POLL_ORDER, "body")

    # The display rows' key within a dashboard, their schema and the required state sections.
    key: ClassVar[tuple[str, ...]]
    layout: ClassVar[str]
    sections: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        poll_schema = (
            "board_id bigint, shown struct<polled_at: timestamp, poll_id: bigint>"
        )
        display_schema = f"board_id bigint, {self.layout}"
        self._drawn = Table(
            spark, self.folder / "drawn", ["board_id", *self.key], display_schema
        )
        self._shown = Table(spark, self.folder / "shown", ["board_id"], poll_schema)

    @abstractmethod
    def draw(self, states: DataFrame) -> DataFrame:
        """Build display rows from one parsed state per dashboard."""

    def update(self, polls: DataFrame, step: Step) -> None:
        poll_order = struct(*POLL_ORDER)
        new_states = written(
            get_latest_polls(parse_usable_states(polls, *self.sections))
            .join(self._shown.read(), "board_id", "left")
            .filter(col("shown").isNull() | (poll_order > col("shown")))
        )
        stale_rows = self._drawn.read(
            lambda df: null_safe_semi_join(df, new_states, ["board_id"])
        )
        # Commit the current polls last so that a retried step treats the same states as new.
        self._drawn.upsert(self.draw(new_states), step, instead_of=stale_rows)
        self._shown.upsert(
            new_states.select("board_id", poll_order.alias("shown")), step
        )

    def result(self) -> DataFrame:
        return self._drawn.read()


class NodeSync(DisplaySync):
    """Sync each dashboard's nodes, including their titles and sizes."""

    key = ("id",)
    layout = "id string, type string, title string, degree bigint, size bigint"

    def draw(self, states: DataFrame) -> DataFrame:
        return display_nodes(states)


class EdgeSync(DisplaySync):
    """Sync each dashboard's edges, including their prices and labels."""

    key = EDGE_KEY
    layout = "src string, dst string, relationship string, price double, label string"
    sections = ("edges",)

    def draw(self, states: DataFrame) -> DataFrame:
        return display_edges(states)
