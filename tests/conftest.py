import os
from pathlib import Path
from uuid import uuid4

import pytest

from forecourt.runtime.session import session_builder
from forecourt.sources.table import Table
from forecourt.sources.warehouse import Warehouse
from tests.support import LARGE_SCALE_CONF, settings

# On small test tables, the JVM's optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to expose expressions that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_scale(spark):
    """Force jobs to use their large-scale code paths."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_scale(request, spark):
    """Run a test against both the small-scale and large-scale code paths."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("things")


@pytest.fixture
def database_url(spark) -> str:
    """Create an embedded in-memory Derby database in Spark's JVM and return its JDBC URL."""
    jvm = spark._jvm
    url = f"jdbc:derby:memory:{uuid4().hex}"
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url
