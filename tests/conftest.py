from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from artloom.session import local_session
from tests import odd_tables
from tests.compare import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        # Two cores, and two attempts per task.
        "spark.master": "local[2,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests inspect stage metrics, which Spark starts evicting after 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # The jobs are too short for the JVM's optimising compiler to pay off.
        monkeypatch.setenv(
            "JDK_JAVA_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        )
        session = local_session(2, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame from a schema (or input table name) and row tuples."""
    return lambda schema, rows: spark.createDataFrame(odd_tables.to_arrow(schema, rows))


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return the directories of three input datasets: generated, handwritten edge cases, and empty."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(edge_case_dir)
    odd_tables.write(empty_dir, empty=True)
    return {
        "generated": get_data_folder("sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["generated", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]
