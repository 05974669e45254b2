"""Tests that stateful jobs process new data incrementally and exactly once."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starload import TableStore, ingest, loads, reports, streaming
from starload.ingest.landing import LEDGER
from starload.jobs import get_area_jobs
from starload.reports.units import CURRENT_VERSIONS
from starload.streaming.corrections import ARRIVALS
from tests.odd_tables import write_edge_case_tables
from tests.support import CSV_HEADER, csv_line, sale, write_tables

JOBS = get_area_jobs("streaming") | {
    job.__name__: job
    for job in (
        loads.late_member_backfill,
        loads.csv_to_gold_load,
        reports.units_report_maintenance,
    )
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, each once on partial input and then twice on the full input."""

    def run_incrementally(name, work_dir):
        data_dir = write_edge_case_tables(work_dir / "input")
        sales_path, drops_path = (
            f"{data_dir}/{table}.parquet" for table in ("landing_sales", "csv_drops")
        )
        sales = pq.read_table(sales_path)
        drops = pq.read_table(drops_path)
        pq.write_table(
            sales.filter(pc.field("batch_no") < pc.max(sales["batch_no"])), sales_path
        )
        pq.write_table(drops.slice(len(drops) // 2), drops_path)
        JOBS[name](spark, data_dir, str(work_dir))
        write_edge_case_tables(work_dir / "input")
        return data_dir, *(
            JOBS[name](spark, data_dir, str(work_dir)).toArrow() for _ in range(2)
        )

    tests = (test for test in request.session.items if "runs" in test.fixturenames)
    names = [
        test.callspec.params["name"] for test in tests if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (reports.units_report_maintenance, CURRENT_VERSIONS),
        (streaming.stream_sale_corrections, ARRIVALS),
    ],
)
def test_batch_reads_only_affected_history_partitions(
    huge, tmp_path, monkeypatch, job, history
):
    def spy_read(store, name, *args):
        df = original_read(store, name, *args)
        partitions.update(
            path.split("/")[-2] for path in df.inputFiles() if name == history
        )
        return df

    sales = [sale(date_id="T1"), sale(date_id="T2")]
    job(huge, write_tables(tmp_path, landing_sales=sales), str(tmp_path))
    original_read, partitions = TableStore.read, set()
    monkeypatch.setattr(TableStore, "read", spy_read)
    sales.append(sale(batch_no=1, revenue=5, landed_at=datetime(2024, 4, 1)))
    job(huge, write_tables(tmp_path, landing_sales=sales), str(tmp_path))
    assert len(partitions) == 1 and partitions.pop().startswith("day_bucket=")


def test_every_file_in_drop_dir_is_ingested_or_logged(spark, tmp_path):
    valid_csv = f"{CSV_HEADER}\n{csv_line()}\n".encode()
    contents = {
        "SALES.CSV": valid_csv,
        "late/no ending": valid_csv,
        "_hidden.csv": valid_csv,
    }
    contents |= {"empty file.csv": b"", "picture.png": b"\x89PNG\xff"}
    (tmp_path / "csv_drops" / "late").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "csv_drops" / name).write_bytes(content)
    assert ingest.csv_landing(spark, str(tmp_path), str(tmp_path)).count() == 2
    assert TableStore(spark, f"{tmp_path}/landing").read(LEDGER).count() == len(
        contents
    )
