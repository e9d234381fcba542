"""The command line lists jobs, runs one and runs a full refresh."""

from starhouse.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert "customer_lifetime_value" in printed and "all_sales_refresh" in printed


def test_runs_a_job_and_a_refresh(spark, tiny_dir, scratch, capsys):
    assert main(["job", "customer_lifetime_value", "--source", tiny_dir, "--output", scratch + "/clv"]) == 0
    stored = spark.read.parquet(scratch + "/clv")
    assert stored.columns == ["CustomerKey", "TotalRevenue", "NumberOfOrders", "CLV"]
    assert stored.count() > 0
    assert main(["refresh", "--source", tiny_dir, "--warehouse", scratch + "/wh", "--prefix", "cli_"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 28
    assert any(line.startswith("gold.customer_lifetime_value\t") for line in lines)
