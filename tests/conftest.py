import random
from pathlib import Path

import pytest

from giftferry import RunOptions, Settings
from giftferry.plans.manifest import Manifest
from giftferry.sources.schemas import TABLES
from giftferry.sources.snapshot import Snapshot
from tests.support import (
    corrupt_rows,
    local_session,
    read_rows,
    sample_dir,
    write_rows,
    write_snapshot,
)


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def sample():
    return str(sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def corrupted(tmp_path_factory, sample):
    """Write a copy of the sample with every kind of dirty data the schemas allow, split into two files per table."""
    folder = tmp_path_factory.mktemp("corrupted")
    rng = random.Random(7)
    for name in TABLES:
        rows = corrupt_rows(name, read_rows(f"{sample}/{name}.parquet"), rng)
        for part in (0, 1):
            write_rows(
                folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows[part::2]
            )
    return str(folder)


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes the given tables as a snapshot and returns its directory."""
    return lambda **tables: write_snapshot(tmp_path / "source", **tables)


@pytest.fixture
def snapshot(spark, source):
    """Return a factory that writes the given tables and opens them as a ``Snapshot``."""

    def open_snapshot(settings=None, **tables):
        return Snapshot(
            spark, source(**tables), RunOptions(settings=settings or Settings())
        )

    return open_snapshot


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def options(out):
    return RunOptions(output_dir=str(out))


@pytest.fixture
def written(spark, out):
    """Return a function that resolves ``job/part`` to its output path in the job's current run."""

    def get_output_path(job_and_part):
        job, _, part = job_and_part.partition("/")
        return Path(Manifest(spark, str(out)).current(job), part)

    return get_output_path
