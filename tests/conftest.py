import os
import tempfile
from datetime import datetime

import pytest

from coverlens import schemas
from coverlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(app="coverlens-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="coverlens-scratch-")


def _ts(day, hour=0):
    return datetime(2026, 1, day, hour)


@pytest.fixture()
def built_tables(spark, scratch):
    # Made-up batches: 1 is the newest stamped file, 2 landed late with an older collection,
    # 3 is the "latest" copy, 4 is incomplete, 5 is a local sample file with no collection time.
    snaps = [
        (1, "https://api/x", _ts(10), "raw_20260110_000000.json", _ts(10, 1)),
        (2, "https://api/x", _ts(5), "raw_20260105_000000.json", _ts(12)),
        (3, "https://api/x", _ts(2), "raw_latest.json", _ts(3)),
        (4, "https://api/x", _ts(20), "raw_20260120_000000.json", _ts(20, 1)),
        (5, "local_file:/tmp/sample_001.json", None, "sample_001.json", _ts(25)),
    ]
    pages = [
        (10, 1, 1, _ts(10), 2, None, "envelope"), (20, 2, 1, _ts(5), 1, None, "envelope"),
        (30, 3, 1, _ts(2), None, None, "envelope"), (40, 4, 1, _ts(20), 9, None, "envelope"),
        (50, 5, 1, _ts(25), None, None, "list"),
    ]

    def ident(lot):
        return (None, None, None, lot, "CONTADOR - 701015")

    recs = [
        (10, 0, "1", ident("X/RE"), ("RSC-VI",)), (10, 1, "2", ident("X/CA"), ("RSC-V",)),
        (20, 0, "1", ident("X/RE"), ("RSC-VI",)), (30, 0, "7", ident("X/ZN"), (None,)),
        (40, 0, "1", ident("X/RE"), ("RSC-VI",)), (50, 0, "8", ident("X/CA"), ("ii",)),
        (50, 1, "9", ident("X/CA"), ("ii",)), (50, 1, "9", ident("X/CA"), ("ii",)),
    ]
    roster = [(1, "CONTADOR", "CA"), (2, "CONTADOR", "RE"), (2, "CONTADOR", "RE")]
    base = f"{scratch}/tables"
    spark.createDataFrame(snaps, schemas.SNAPSHOTS).write.parquet(f"{base}/snapshots.parquet")
    spark.createDataFrame(pages, schemas.API_PAGES).write.parquet(f"{base}/api_pages.parquet")
    rec_ddl = ("page_id long, position int, id string, identificacao struct<nome:string,siape:string,email:string,"
               "lotacao:string,cargo:string>, requerimento struct<nivel_rsc_pretendido:string>")
    spark.createDataFrame(recs, rec_ddl).write.parquet(f"{base}/raw_records.parquet")
    spark.createDataFrame(roster, schemas.STAFF_ROSTER).write.parquet(f"{base}/staff_roster.parquet")
    return base
