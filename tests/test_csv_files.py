"""Reading statement CSV files: quoted names, CRLF, day-first dates, differing headers."""

import datetime as dt

import pytest

from riskloom.sources.csv_files import read_financials

# Made-up companies and amounts.
FIRST = ('cik,ddate,revenue,assets,name\r\n'
         '11,30/06/2021,,900,"Northwind Mills, Ltd"\r\n'
         '11,30/06/2022,120.5,950,"Northwind Mills, Ltd"\r\n')
SECOND = 'name,assets,cik,revenue,currency,ddate\nHarbour Tools,70,12,8,EUR,2022-12-31\n'


def test_columns_bind_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "first.csv").write_bytes(FIRST.encode())
    (tmp_path / "second.csv").write_bytes(SECOND.encode())
    rows = sorted(read_financials(spark, str(tmp_path)).collect(), key=lambda r: (r.cik, r.ddate))
    assert [(r.dataset_id, r.cik, r.ddate, r.revenue, r.assets, r.name, r.extra and r.extra["currency"]) for r in rows] == [
        ("first", 11, dt.date(2021, 6, 30), None, 900.0, "Northwind Mills, Ltd", None),
        ("first", 11, dt.date(2022, 6, 30), 120.5, 950.0, "Northwind Mills, Ltd", None),
        ("second", 12, dt.date(2022, 12, 31), 8.0, 70.0, "Harbour Tools", "EUR")]
    assert all(r.debt is None for r in rows)


def test_a_file_names_its_own_dataset_and_keeps_its_text(spark, tmp_path):
    """Quoted line breaks, commas, backslashes and spaces; short and comma-only rows; a byte-order mark."""
    folder = tmp_path / "below" / "dataset_id=other"
    folder.mkdir(parents=True)
    (folder / "part 1.csv").write_bytes(
        '\ufeffname,dataset_id,revenue,fy,cik,revenue\n'
        '" A ""B"",\r\nC\\ \n",panel_1,1e3,2020,0012,5\n'
        ' é  x ,panel_2\n'
        ',,,,,\n'.encode())
    (folder / "only_header.csv").write_bytes(b"cik,name\n")
    (folder / "empty.csv").write_bytes(b"")
    rows = read_financials(spark, str(tmp_path)).collect()
    assert [(r.dataset_id, r.cik, r.revenue, r.name, r.extra["fy"]) for r in rows] == [
        ("panel_1", 12, 1000.0, ' A "B",\r\nC\\ \n', "2020"), ("panel_2", None, None, " é  x ", None),
        ("part 1", None, None, None, None)]
    assert {r.dataset_id for r in read_financials(spark, str(tmp_path), "given").collect()} == {"given"}


def test_many_batches_and_files_in_one_task(spark, tmp_path):
    """The header holds for all batches of a file, and each file has its own."""
    for i in range(6):
        names = ["cik", "assets", "debt"][i % 3:] + ["cik", "assets", "debt"][:i % 3]
        lines = [",".join(str({"cik": n, "assets": n + 0.5, "debt": i}[c]) for c in names) for n in range(12_000)]
        (tmp_path / f"f{i}.csv").write_text("\n".join([",".join(names), *lines]))
    rows = read_financials(spark, str(tmp_path))
    assert rows.count() == 72_000
    assert rows.where("assets = cik + 0.5 AND dataset_id = concat('f', int(debt))").count() == 72_000


def test_a_file_with_too_many_columns_stops_the_read(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("cik,a,b,c\n1,2,3,4\n")
    assert read_financials(spark, str(tmp_path), max_columns=4).count() == 1
    with pytest.raises(Exception, match="more than 3 columns"):
        read_financials(spark, str(tmp_path), max_columns=3).collect()
