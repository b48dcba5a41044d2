import pytest

from airledger.session import build_local_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import build_arrow_table, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4)
    # Use a time zone with daylight saving time; results must not depend on it.
    session.conf.set("spark.sql.session.timeZone", "America/Denver")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from a DDL schema and tuples."""

    def create_df(ddl, rows):
        names = [column.split()[0] for column in ddl.split(", ")]
        return spark.createDataFrame(
            build_arrow_table([dict(zip(names, row)) for row in rows], ddl), ddl
        )

    return create_df


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Write a set of source tables from rows and return their directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def setting(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, setting):
    """Force the large-input code paths on small inputs: enable salting and disable broadcasts."""
    monkeypatch.setattr("airledger.operators.joins.HOT_MIN_ROWS", 10)
    monkeypatch.setattr("airledger.operators.joins.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr("airledger.sources.tables.MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
