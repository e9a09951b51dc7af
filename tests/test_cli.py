"""The command line: listing jobs and running one to a new folder."""

from pvfleet import __main__ as cli
from pvfleet.functions.timebounds import SNAPSHOT_AS_OF
from pvfleet.plans import analytics

from tests.frames import assert_same


def test_lists_the_jobs(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"daily_energy", "ingest_register_polls", "apply_site_changes", "stream_minute_series"} <= set(names)


def test_runs_a_job_and_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    cli.run(spark, "daily_energy", sf0001, out, as_of=SNAPSHOT_AS_OF)
    written = spark.read.parquet(out)
    assert_same(written, analytics.daily_energy(spark, sf0001, as_of=SNAPSHOT_AS_OF).toPandas())
