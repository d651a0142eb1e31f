import os

import pytest

from ganttry.operators.embedding import LexiconEncoder
from ganttry.session import build_session
from ganttry.sources.tables import load

pytest.register_assert_rewrite("tests.brute_force", "tests.support")

# The tests run thousands of tiny jobs, so the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Return a data directory of small edge-case tables."""
    from tests.odd_tables import write_edge_case_tables

    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_folder():
    """Return a data directory with enough data to evaluate models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def encoder(spark, odd_folder):
    return LexiconEncoder(load(spark, odd_folder, "lexicon"))


@pytest.fixture
def output(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def fetched_rows(spark, monkeypatch):
    """Record the row count of every result collected to the driver during the test."""
    row_counts, df_class = [], type(spark.range(0))

    def track_row_count(method):
        def wrapper(df):
            result = method(df)
            row_counts.append(len(result))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas", "inputFiles"):
        monkeypatch.setattr(df_class, name, track_row_count(getattr(df_class, name)))
    return row_counts
