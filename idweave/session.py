"""Session helpers: a configured local session and shared work folders."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def local_session(checkpoint_dir: str, cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI).

    Job outputs and lineage cuts go to ``checkpoint_dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("idweave")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to reach it, so there is no machine-local
    default: set it when the session is built.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the outputs of one run of ``job``."""
    return f"{checkpoint_root(spark)}/idweave-work/{job}/{uuid.uuid4().hex}"


# Where each table written by this process lies, so that it can be discarded.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _read_back(df: DataFrame, path: str) -> DataFrame:
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def read_together(tables: list[DataFrame]) -> DataFrame:
    """All rows of tables that :func:`cut_lineage` or :func:`materialize` returned, as one scan.

    The tables must have the same columns.
    """
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*[_written[t] for t in tables])


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`cut_lineage` or :func:`materialize` returned in this process.

    Nothing that still reads the table may be used afterwards.  Any other DataFrame is left alone.
    """
    path = _written.pop(table, None)
    if path is not None:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table survives the loss of the executors that computed it (unlike a
    local checkpoint), keeps iterative plans from growing, and costs one job:
    an eager RDD checkpoint would compute the plan twice.  The file sizes also
    give the planner real statistics for its broadcast decisions.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/idweave-cuts/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return _read_back(df, path)


def materialize(df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
    """Like :func:`cut_lineage`, and also count the rows written, in the same job.

    ``metrics`` are extra aggregate Columns observed on the rows of ``df``.
    Returns the table read back and the observed values, with the row count
    under ``rows``.  Sizes learnt this way bound later broadcasts.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/idweave-cuts/{uuid.uuid4().hex}"
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in metrics.items()])
    out.write.parquet(path)
    values = {k: (v if v is not None else 0) for k, v in obs.get.items()}
    return _read_back(df, path), values
