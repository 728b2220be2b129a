"""Current graph snapshots for each dashboard, imported from externally written state files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from marketweave.operators.documents import explode_states
from marketweave.storage.scratch import written
from marketweave.storage.table import Table

ERROR = "error"


def _board_id_from_path(path: str) -> Column:
    return (
        regexp_extract(path, r"/board_id=(-?\d+)/[^/]*$", 1)
        .try_cast("long")
        .alias("board_id")
    )


class BoardSnapshots:
    """A table of all boards' ``stats``, ``vertices`` and ``edges``, distinguished by ``section``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = Table(spark, path, ["board_id", "section", "entry_no"])

    def import_files(self, input_dir: str) -> DataFrame:
        """Replace each board's snapshot with the single file in ``<input_dir>/board_id=<n>``.

        Returns the stored entries, plus one row in the ``error`` section for each file that is
        not one complete JSON object. Boards with a malformed file keep their existing snapshot.
        """
        raw_df = self._spark.read.text(
            input_dir, wholetext=True, recursiveFileLookup=True
        )
        # Spark lists empty files but does not scan them, so use the listing to report them too.
        file_paths = self._spark.createDataFrame(
            list(zip(raw_df.inputFiles())), "path string"
        )
        boards = written(
            file_paths.groupBy(_board_id_from_path("path")).count().dropna()
        )
        if duplicate := boards.filter("count > 1").first():
            raise ValueError(
                f"board {duplicate['board_id']} has several state files in {input_dir}"
            )

        documents = raw_df.select(
            _board_id_from_path("_metadata.file_path"), col("value").alias("body")
        )
        entries = written(explode_states(documents.dropna(), "board_id"))
        valid_board_ids = entries.filter("section = 'stats'").select("board_id")

        def filter_valid_boards(df: DataFrame) -> DataFrame:
            return df.join(valid_board_ids, "board_id", "left_semi")

        existing_df = (
            self._table.read(filter_valid_boards) if self._table.stored_rows else None
        )
        self._table.upsert(entries, instead_of=existing_df)
        errors = boards.join(valid_board_ids, "board_id", "left_anti").select(
            "board_id", lit(ERROR).alias("section"), lit(1).alias("entry_no")
        )
        return self._table.read(filter_valid_boards).unionByName(
            errors, allowMissingColumns=True
        )

    def read(self) -> DataFrame:
        """Read the entries of every board's current snapshot."""
        return self._table.read()
