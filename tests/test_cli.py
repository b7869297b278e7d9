"""The command line lists every job and runs one into a new folder."""

from quarry.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert names == sorted(jobs()) and "sales_by_year" in names and "stream_window_join" in names


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    main(["run", "web_daily_pv", "--root", sf001, "--out", out])
    from quarry.plans import weblog

    back = spark.read.parquet(out)
    expect = weblog.run_web_daily_pv(spark, sf001)
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0
