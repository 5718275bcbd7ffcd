"""A batch over all datasets: a failing upload is recorded and the others are assessed;
rerunning the same batch gives the same stored results."""

import os
import shutil

import pandas as pd

from riskloom.plans.batch import DECISIONS, assess_datasets, assessable_rows, subtotals
from riskloom.session import fresh_path
from tests.compare import data_dir


def _folder_with_bad_upload(src: str, dst: str) -> None:
    for name in ("statement_rows", "datasets", "upload_lines"):
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    datasets = pd.read_parquet(os.path.join(dst, "datasets.parquet"))
    extra = datasets.iloc[[0]].copy()
    extra["dataset_id"], extra["kind"], extra["file_name"] = "ds_bad_upload", "csv", "bad.csv"
    pd.concat([datasets, extra]).to_parquet(os.path.join(dst, "datasets.parquet"), index=False)
    lines = pd.read_parquet(os.path.join(dst, "upload_lines.parquet"))
    # Made-up upload without revenue and assets columns.
    bad = pd.DataFrame({"dataset_id": "ds_bad_upload", "line_no": [0, 1, 2],
                        "text": ["cik,ddate,net_income,debt,equity,cash_flow\r",
                                 "1,31/12/2024,5,1,2,3\r", "1,31/12/2025,6,1,2,3\r"]})
    bad["line_no"] = bad["line_no"].astype(lines["line_no"].dtype)
    pd.concat([lines, bad]).to_parquet(os.path.join(dst, "upload_lines.parquet"), index=False)


def test_bad_dataset_does_not_stop_the_batch(spark, data_root, tmp_path):
    _folder_with_bad_upload(data_dir("sf0.001"), str(tmp_path))
    store = fresh_path(spark, "test_batch")
    outcomes = {r.dataset_id: r for r in assess_datasets(spark, str(tmp_path), batch_id="b1",
                                                         store=store).collect()}
    bad = outcomes["ds_bad_upload"]
    assert bad.status == "failed" and bad.companies is None
    assert bad.error == "Missing columns: ['revenue', 'assets']"
    ok = [r for r in outcomes.values() if r.status == "success"]
    assert ok and all(r.companies is not None for r in ok)
    assessed = spark.read.parquet(f"{store}/assessments")
    runs = {r.run_id for r in assessed.select("run_id").distinct().collect()}
    assert "b1:ds_bad_upload" not in runs and len(runs) == sum(1 for r in ok if r.companies)
    summary = spark.read.json(f"{store}/summary").collect()[0]
    failed = sum(1 for r in outcomes.values() if r.status == "failed")
    assert (summary.total, summary.failed, summary.succeeded) == (len(outcomes), failed, len(ok))
    first = sorted(map(tuple, assessed.drop("run_id").collect()), key=str)
    assess_datasets(spark, str(tmp_path), batch_id="b1", store=store)
    again = sorted(map(tuple, spark.read.parquet(f"{store}/assessments").drop("run_id")
                              .collect()), key=str)
    assert first == again


def test_subtotals_are_the_sums_of_their_parts(spark):
    owners = [("p1", "panel", "ann"), ("p2", "panel", "bo"), ("u1", "csv", "ann")]
    companies = [("p1", 1, 80, "High", "Confirmed Risk"), ("p1", 2, 10, "Low", "Stable"), ("p1", 3, 0, "Low", "Stable"),
                 ("p2", 1, 90, "High", "Financial Risk"), ("u1", 1, 20, "Low", "Hidden Risk")]
    assessed = spark.createDataFrame(
        companies, "dataset_id string, cik bigint, risk_score int, risk_level string, decision string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in subtotals(
        assessed, spark.createDataFrame(owners, "dataset_id string, kind string, owner string")).collect()}
    facts = {d: (owner, kind) for d, kind, owner in owners}
    expected = {}
    for mask in range(8):
        for dataset, _, score, level, decision in companies:
            key = tuple(v if mask >> i & 1 else None for i, v in enumerate((*facts[dataset], level)))
            expected.setdefault(key, []).append((dataset, score, decision))
    assert got == {key: (len({d for d, _, _ in own}), len(own), *[
        sum(x == label for _, _, x in own) for label in DECISIONS.values()], sum(s for _, s, _ in own) / len(own))
        for key, own in expected.items()}


def test_a_dataset_that_fails_on_a_rerun_leaves_nothing_behind(spark, data_root, tmp_path):
    _folder_with_bad_upload(data_dir("sf0.001"), str(tmp_path))
    store = fresh_path(spark, "test_rerun")
    first = assess_datasets(spark, str(tmp_path), batch_id="b", store=store).where("kind = 'csv' AND companies > 0")
    broken = first.first()["dataset_id"]
    files = spark.read.parquet(f"{store}/assessments").inputFiles()
    assert len(files) <= 2 * spark.read.parquet(f"{store}/outcomes").count()
    lines = pd.read_parquet(tmp_path / "upload_lines.parquet")
    lines.loc[(lines.dataset_id == broken) & (lines.line_no == 0), "text"] = "cik"
    lines.to_parquet(tmp_path / "upload_lines.parquet", index=False)
    assess_datasets(spark, str(tmp_path), batch_id="b", store=store)
    assessed = spark.read.parquet(f"{store}/assessments")
    assert assessed.count() > 0 and assessed.where(f"dataset_id = '{broken}'").isEmpty()


def test_uploads_are_parsed_once(spark, data_root):
    rows, outcomes = assessable_rows(spark, data_dir("sf0.001"))
    for table in (rows, outcomes):
        assert table.inputFiles() and not [f for f in table.inputFiles() if "upload_lines" in f]
