"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicktide.files import Folder, TrackedFileWriter
from clicktide.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktide-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clicktide/{prefix}-{uuid4().hex[:16]}"


class ScratchSpace:
    """Storage for the intermediate tables of a single computation.

    Materializing a result truncates its lineage in a way that survives executor loss, and gives
    the optimizer its actual size instead of an estimate that grows with every iteration.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._root = Folder(spark, new_folder(spark, prefix))
        self._own = TrackedFileWriter(self._root)
        self._saved: dict[str, DataFrame] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame backed by the written files."""
        name = self._own.new_folder("table")
        path = f"{self._root.path}/{name}"
        df.write.parquet(path)
        self._saved[name] = self._spark.read.schema(df.schema).parquet(path)
        return self._saved[name]

    def save_counted(
        self, df: DataFrame, flag_col: str | None = None
    ) -> tuple[DataFrame, int]:
        """Save ``df`` and count its rows in one pass (only where ``flag_col`` is true, if set)."""
        observation = Observation()
        count_expr = F.count_if(flag_col) if flag_col else F.count("*")
        saved_df = self.save(df.observe(observation, count_expr.alias("rows")))
        return saved_df, observation.get["rows"]

    def keep_only(self, *retained_dfs: DataFrame) -> None:
        """Delete all tables saved in this scratch space except the given ones."""
        self._saved = {
            name: df
            for name, df in self._saved.items()
            if any(df is x for x in retained_dfs)
        }
        self._own.keep_only(set(self._saved))
