import datetime as dt
import os

import pytest

from riskloom.session import build_session

STATEMENT_SCHEMA = ("dataset_id string, cik bigint, ddate date, revenue double, net_income double, "
                    "assets double, liabilities double, debt double, equity double, "
                    "cash_flow double, receivables double, cogs double, name string, "
                    "loaded_at timestamp_ntz")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(scratch / "checkpoints"),
                                   "spark.sql.warehouse.dir": str(scratch / "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def statement_frame(spark, rows):
    """Statement rows from dicts; missing keys are NULL."""
    cols = [c.split()[0] for c in STATEMENT_SCHEMA.split(", ")]
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("dataset_id", "ds_test")
        r.setdefault("loaded_at", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i))
        if isinstance(r.get("ddate"), str):
            r["ddate"] = dt.date.fromisoformat(r["ddate"])
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, STATEMENT_SCHEMA)
