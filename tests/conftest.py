import os
import tempfile

import pytest

from cohortlens.session import local_session

CDM_TABLES = (
    "concept", "concept_ancestor", "concept_set_item", "observation_period", "visit_occurrence",
    "measurement", "observation", "condition_occurrence", "procedure_occurrence", "drug_exposure",
    "note", "nlp_mention", "person", "visit_detail",
)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd); tests that
    need a folder the data directory lacks are skipped."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(cores=4, shuffle_partitions=8, scratch_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    cons = {}

    def connect(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in CDM_TABLES:
                path = os.path.join(folder, t + ".parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[folder] = con
        return cons[folder]

    return connect
