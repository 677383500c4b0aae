"""Command line: listing jobs and running one into a Parquet folder."""

from roadlake.__main__ import jobs, main
from roadlake.session import new_run_folder


def test_every_job_has_a_description():
    for name, fn in jobs().items():
        assert (fn.__doc__ or "").strip(), name


def test_run_writes_the_job_result(spark, sf0001):
    out = new_run_folder(spark, "test-cli")
    main(["run", "record_ids", "--folder", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{sf0001}/observations.parquet").count()
    assert written.columns == ["obs_id", "id"]
